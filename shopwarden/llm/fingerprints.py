"""I-Match document fingerprints with randomised lexicons, using only DataFrame functions.

The lexicon contains terms with mid-range inverse document frequency (IDF), which excludes very
common and very rare terms. A document's first signature is a hash of its sorted distinct lexicon
terms (Chowdhury et al., 2002). Changing one term changes that hash, so additional signatures are
computed over random subsets of the lexicon, only some of which are affected by an edit (Kolcz,
Chowdhury and Alspector, 2004). Subset sizes halve at each level, so for a text of any length some
subsets contain only a few of its terms and are robust to large edits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_prepend,
    call_function,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    log,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from shopwarden.functions.text import empty_if_null, quoted
from shopwarden.llm.expressions import bind, extract_matches
from shopwarden.llm.lookup import lookup_values
from shopwarden.llm.storage import stored
from shopwarden.sources.scratch import CountedRows

TERM = r"[\p{L}\p{N}]+"
# Keep terms with a document frequency between roughly 1 in 8,000 and 1 in 20.
MIN_IDF, MAX_IDF = 3.0, 9.0
SUBSET_SIZES, SUBSETS_PER_SIZE = 12, 6
_CODE_BITS = 31


def build_lexicon(
    docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> CountedRows:
    """Build a lexicon of the terms whose IDF across `docs` is between `min_idf` and `max_idf`.

    A term is a lowercased run of letters and digits. It is stored as a hash (`key`) and a
    pseudorandom code (`value`) that determines its subset. IDF is ln(rows / rows containing the
    term), counting duplicate rows and rows without text.
    """
    idf = log(lit(docs.count()) / col("count"))
    doc_freqs = docs.select(explode(_term_hashes()).alias("key")).groupBy("key").count()
    code = shiftrightunsigned("key", 64 - _CODE_BITS).cast("int")
    return stored(
        doc_freqs.filter(idf.between(min_idf, max_idf)).select(
            "key", code.alias("value")
        )
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: CountedRows,
    keep_cols: Sequence[str] = ("doc_id",),
    distinct: bool = False,
) -> DataFrame:
    """Return each row's `keep_cols` and the `fingerprint` of its `text`, an array of signatures.

    The signature over the full lexicon comes first; subsets with no term from the text are skipped.
    Identical texts have identical fingerprints regardless of ID, and texts are not truncated. A
    text with no lexicon terms uses its own hash as its only signature, so it matches only exact
    duplicates. Null text is treated as empty. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.

    With `distinct`, rows are deduplicated on `keep_cols`, and duplicates must have the same text.
    The result is then partitioned by `keep_cols`, so joining on them doesn't shuffle it again.
    """
    alias_to_name = {
        f"kept{i}": name for i, name in enumerate(keep_cols) if name != "fingerprint"
    }
    hashed_docs = docs.select(
        xxhash64(empty_if_null("text")).alias("text_hash"),
        *(col(quoted(name)).alias(alias) for alias, name in alias_to_name.items()),
        _term_hashes().alias("keys"),
    )
    codes = col("found")
    signatures = array_prepend(_subset_signatures(codes), xxhash64(codes))
    fingerprint = when(size(codes) > 0, signatures).otherwise(array("text_hash"))
    id_cols = [*alias_to_name] if distinct else ["text_hash", *alias_to_name]
    doc_codes = lookup_values(hashed_docs, id_cols, lexicon, distinct)
    return doc_codes.select(*alias_to_name, fingerprint).toDF(
        *alias_to_name.values(), "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of signatures shared by two fingerprints, from 0 to 1."""
    return size(array_intersect(left, right)) / greatest(size(left), size(right))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as hyphen-separated hexadecimal signatures."""
    hex_signatures = transform(
        fingerprint, lambda signature: lpad(F.hex(signature), 16, "0")
    )
    return lower(concat_ws("-", hex_signatures))


def _term_hashes() -> Column:
    terms = extract_matches(lower("text"), TERM)
    return array_distinct(transform(terms, lambda term: xxhash64(term)))


def _subset_signatures(codes: Column) -> Column:
    """Hash each non-empty subset. Codes are grouped by leading zeros (level), then remainder."""

    def level_signatures(leading_zeros: Column) -> Column:
        def hash_subsets(level_codes: Column) -> Column:
            subsets = transform(
                lit(list(range(SUBSETS_PER_SIZE))),
                lambda remainder: F.filter(
                    level_codes, lambda code: code % SUBSETS_PER_SIZE == remainder
                ),
            )
            non_empty = F.filter(subsets, lambda subset: size(subset) > 0)
            return transform(non_empty, lambda subset: xxhash64(leading_zeros, subset))

        shift = _CODE_BITS - 1 - leading_zeros
        level_codes = F.filter(
            codes, lambda code: call_function("shiftright", code, shift) == 1
        )
        return bind(level_codes, hash_subsets)

    return flatten(transform(lit(list(range(SUBSET_SIZES))), level_signatures))
