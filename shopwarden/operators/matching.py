"""Multi-pattern term matching, with helpers to filter, sort and mask the hits.

Terms match as literal substrings, without word boundaries or wildcards. Nested and overlapping
terms all match, and each term is reported once regardless of how often it occurs.
"""

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from shopwarden.functions.text import as_column, join_with_commas
from shopwarden.operators.parsing import with_materialized_column

MASK = "***"
# An automaton's memory footprint is tens of times the byte size of its terms.
MAX_SHARD_BYTES = 4 << 20


class Matcher:
    """Searches text for the terms of a word list.

    `terms` has one row per distinct, non-empty `term`; its other columns are included in each hit.
    With `ignore_case`, the text is lowercased and the terms must already be lowercase.

    Matching uses an Aho-Corasick (1975) automaton, which scans each text once, needs no shuffle
    and supports streaming. The list is split into shards of at most `max_shard_bytes`; an oversized
    term gets its own shard. Each shard is collected and broadcast separately, and requires its own
    pass over the texts.
    """

    def __init__(
        self,
        terms: DataFrame,
        ignore_case: bool = False,
        max_shard_bytes: int = MAX_SHARD_BYTES,
    ):
        self.terms = terms.select(
            "term", *(name for name in terms.columns if name != "term")
        )
        self.ignore_case = ignore_case
        self._scans = [self._scan(shard) for shard in self._shards(max_shard_bytes)]

    def with_hits(
        self, df: DataFrame, text: Column | str, output_col: str = "hits"
    ) -> DataFrame:
        """Add the matching rows of `terms` as an array sorted by term; empty for null text."""
        search_text = lower(text) if self.ignore_case else as_column(text)
        first_scan, *remaining_scans = self._scans
        hits_df = with_materialized_column(df, output_col, first_scan(search_text))
        for scan in remaining_scans:
            hits_df = with_materialized_column(
                hits_df, output_col, sort_array(concat(output_col, scan(search_text)))
            )
        return hits_df

    def _shards(self, max_bytes: int) -> Iterator[list[dict]]:
        entry = struct(*self.terms.columns)
        shard, shard_bytes = [], 0
        for row, row_bytes in self.terms.select(
            entry, octet_length(to_json(entry))
        ).toLocalIterator():
            if shard and shard_bytes + row_bytes > max_bytes:
                yield shard
                shard, shard_bytes = [], 0
            shard.append(row.asDict(recursive=True))
            shard_bytes += row_bytes
        yield shard

    def _scan(self, shard: list[dict]) -> Callable[[Column], Column]:
        sorted_entries = pa.array(shard, to_arrow_type(self.terms.schema)).sort(
            by="term"
        )
        broadcast_entries = self.terms.sparkSession.sparkContext.broadcast(
            sorted_entries
        )

        @arrow_udf(ArrayType(self.terms.schema).simpleString())
        def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            entries = broadcast_entries.value
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for index, term in enumerate(entries.field("term").to_pylist()):
                automaton.add_word(term, index)
            automaton.make_automaton()
            for texts in batches:
                hit_indices, offsets = [], [0]
                for text in texts.to_numpy(zero_copy_only=False):
                    if text and automaton:
                        hit_indices += sorted(
                            {index for _, index in automaton.iter(text)}
                        )
                    offsets.append(len(hit_indices))
                yield pa.ListArray.from_arrays(
                    offsets, entries.take(pa.array(hit_indices, pa.int32()))
                )

        return match_terms


def any_hit(hits_col: str = "hits") -> Column:
    return size(hits_col) > 0


def hit_terms(hits_col: str = "hits") -> Column:
    """Return the matched terms in code-point order."""
    return col(hits_col)["term"]


def joined_terms(hits_col: str = "hits") -> Column:
    """Return the matched terms as a comma-separated string, in code-point order."""
    return join_with_commas(hit_terms(hits_col))


def filter_hits_by_tier(tier: str, hits_col: str = "hits") -> Column:
    return F.filter(hits_col, lambda hit: hit["tier"] == tier)


def sort_hits_by_position(hits_col: str = "hits") -> Column:
    """Sort the hits by their `position` in the word list."""
    keyed_hits = transform(
        hits_col, lambda hit: struct(hit["position"], hit.alias("hit"))
    )
    return sort_array(keyed_hits)["hit"]


def mask_hits(text_col: str, hits_col: str = "hits", mask: str = MASK) -> Column:
    """Replace every occurrence of the matched terms with `mask`.

    Longer terms are replaced first, so masking a nested term can't leave the enclosing term
    partly visible.
    """
    keyed_terms = transform(
        hit_terms(hits_col), lambda term: struct(-length(term), term.alias("term"))
    )
    return aggregate(
        sort_array(keyed_terms)["term"],
        text_col,
        lambda acc, term: replace(acc, term, lit(mask)),
    )
