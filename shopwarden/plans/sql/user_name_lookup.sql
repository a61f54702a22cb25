SELECT id, user_id, coalesce(first_name, '') AS user_name
FROM violation_history LEFT JOIN {{first_user_names}} USING (user_id)
