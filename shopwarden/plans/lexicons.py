"""Load the shared term table and compute word list statistics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopwarden.operators.lexicons import WordLists, tier_counts
from shopwarden.operators.ordering import with_row_numbers
from shopwarden.running import reported
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.warehouse import Warehouse

TERMS = TableSpec(
    "terms",
    {
        "file_name": "string",
        "term": "string",
        "tier": "string",
        "label": "string",
        "list_position": "int",
    },
)


@reported
def load_terms(lists: WordLists, warehouse: Warehouse) -> int:
    """Overwrite the term table with the three lists' distinct terms and return the row count."""
    graded_df = with_row_numbers(lists.graded(), "list_position", ["position"]).drop(
        "position"
    )
    terms_df = _union_term_lists(
        plain=lists.plain(), delimited=lists.tiered(), graded=graded_df
    )
    return warehouse.folder_table(TERMS).overwrite(terms_df)


def lexicon_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per tier in the rule-tiered and manually graded lists.

    A graded term listed under multiple tiers is counted in each, so conflicts remain visible.
    """
    lists = WordLists.from_dataset(spark, data_dir)
    return _union_term_lists(
        delimited=tier_counts(lists.tiered()), graded=tier_counts(lists.graded_lines())
    )


def _union_term_lists(**dfs_by_name: DataFrame) -> DataFrame:
    tagged_dfs = [
        df.select(lit(name).alias("file_name"), "*") for name, df in dfs_by_name.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
