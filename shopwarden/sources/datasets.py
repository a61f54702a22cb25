"""Input datasets, each stored as a Parquet file or directory named `<dataset>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from shopwarden.session import configure

SCHEMAS = {
    "behavior_logs": """
        log_id string,
        device struct<brand: string, plat: string, platv: string, softv: string, uname: string,
                      userkey: string, device: string>,
        gis struct<ip: string>, network struct<net: string>, opa string, log_type string,
        ts decimal(20,3), product_id string, order_id string, user_id string,
        keywords array<string>""",
    "order_details": """
        order_id string, user_id string, user_name string, phone_number string,
        product_link string, product_id string, color string, size string, item_id string,
        material string, sale_num int, sale_amount decimal(18,2), total_amount decimal(18,2),
        product_name string, is_online_sales boolean, shipping_address string,
        recommendations_product_ids array<string>, ds timestamp, ts decimal(20,3)""",
    "order_reviews": """
        review_id bigint, order_id string, user_id string, ai_review string, posted_at timestamp,
        sentiment string, abusive boolean""",
    "topic_messages": "msg_id bigint, topic string, arrived_at timestamp, payload string",
    "product_catalog": """
        id bigint, product_link string, sale_amount decimal(18,2), product_desc string,
        product_id string, item_id string, material string, is_online_sales boolean,
        color_list array<string>, size_list array<string>, comments string,
        recommendations_product_id array<string>, ts bigint""",
    "user_profiles": "user_id string, uname string, phone_num string, address string",
    "device_lines": "line_id bigint, object_path string, raw_line string",
    "keyed_writes": "seq bigint, arrived_at timestamp, row_key string, op string, payload string",
    "enriched_history": """
        id bigint, order_id string, user_id string, user_name string, product_id string,
        total_amount decimal(18,2), product_name string, brand string, english_name string,
        chinese_name string, ai_review string, has_sensitive_content boolean,
        sensitive_words string, violation_handled boolean, ds date, created_time timestamp""",
    "violation_history": """
        id bigint, user_id string, order_id string, sensitive_words string,
        review_content string, violation_level string, p0_count int, p1_count int, p2_count int,
        handled boolean, created_time timestamp""",
    "lexicon_lines": "line_id bigint, file_name string, raw_line string",
    "ip_ranges": "range_id bigint, ip_from bigint, ip_to bigint, province string, city string",
    "documents": "doc_id bigint, text string",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding a schema inference job."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(dataset_path(data_dir, name))
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream of its existing and newly arriving files."""
    return stream_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet file or directory tree, limiting each micro-batch to 1 GiB per core."""
    parent, separator, name = path.rpartition("/")
    return (
        configure(spark)
        .readStream.schema(schema)
        .option("recursiveFileLookup", True)
        # By default, Spark skips files more than a week older than the newest file.
        .option("maxFileAge", "1000000d")
        .option("maxBytesPerTrigger", spark.sparkContext.defaultParallelism << 30)
        # A file stream accepts the path of a single file only as a glob pattern.
        .parquet(f"{parent}{separator}{{{name}}}")
    )
