SELECT * FROM {{page_events}} WHERE user_id NOT IN ('', 'default_user')
