"""Dictionary-free word segmentation of reviews and discovery of abusive terms."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    stack,
    struct,
    to_date,
    transform,
    unhex,
    when,
    xxhash64,
)

from shopwarden.functions.text import char_ngrams, empty_if_null
from shopwarden.operators.joins import skew_join
from shopwarden.operators.lexicons import WordLists
from shopwarden.operators.matching import Matcher, any_hit, mask_hits
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.scratch import materialize

# Adjacent tokens are merged if the conditional probability of either reaches this threshold.
MIN_COHESION = 0.25
# Chinese words have up to four ideographs. Longer cohesive sequences are treated as set phrases.
MAX_WORD_LENGTH = 4
# Log odds of each word length within a set phrase, relative to the most common length.
LENGTH_PRIOR = {1: -1.5, 2: 0.0, 3: -1.0}
_IDEOGRAPH = r"\p{IsHan}"
_SPACED_WORD = r"[\p{L}&&\P{IsHan}][\p{L}\p{M}&&\P{IsHan}]*+"
# Characters that can be inserted between letters to obfuscate a word while keeping it readable.
_FILLER = r"[^\p{L}\p{N}\n]"
# The z-score of a 95% confidence interval.
_CONFIDENCE_Z = 1.96


def explode_words(df: DataFrame, text_col: str, set_phrases: bool = False) -> DataFrame:
    """Tokenize `text_col` and explode it into one row per lowercased `word`.

    Chinese word boundaries are learned from the input. Within a word, an ideograph is predictable
    from the two preceding or the two following ones. At a boundary it is predictable from neither,
    because many other ideographs share that context. Frequently repeated sentences are cohesive
    too, so they are split in a second pass. With `set_phrases`, they are kept whole, and words in
    space-delimited scripts are merged into phrases the same way. Duplicate texts count once, so
    copy-pasted text doesn't bias the segmentation.
    """
    spaced_pattern = (
        f"{_SPACED_WORD}(?: {_SPACED_WORD})*+" if set_phrases else _SPACED_WORD
    )
    matches = regexp_extract_all(
        lower(text_col), lit(f"{_IDEOGRAPH}+|{spaced_pattern}"), 0
    )
    runs = df.withColumn("_text", xxhash64(text_col)).withColumn(
        "run", explode(matches)
    )
    counts = materialize(
        runs.groupBy("run").agg(count_distinct("_text").alias("texts"))
    )
    segmented = (
        _segment_runs(counts)
        if set_phrases
        else _split_long_phrases(materialize(_segment_runs(counts)))
    )
    return skew_join(runs, segmented, "run").select(
        *df.columns, explode("words").alias("word")
    )


def propose_terms(
    reviews: DataFrame, lists: WordLists, min_confidence: float = 0.5
) -> DataFrame:
    """Return unlisted `candidate` terms with supporting counts from moderator-labeled reviews.

    A `phrase` is proposed if, with 95% confidence, at least `min_confidence` of the reviews that
    contain it are abusive. A `disguise` is a listed term (given in `resembles`) obfuscated with
    filler characters; it only needs a simple majority of abusive reviews. `missed_reviews` counts
    the abusive reviews that match no listed term. Duplicate texts count once.
    """
    all_terms = (
        lists.plain().union(lists.delimited()).union(lists.graded().select("term"))
    )
    known_terms = all_terms.select(lower("term").alias("term")).distinct()
    texts = reviews.filter(col("abusive").isNotNull()).select(
        lower("ai_review").alias("text"), "abusive"
    )
    labeled = materialize(
        Matcher(known_terms)
        .with_hits(texts.distinct(), "text")
        .select(
            monotonically_increasing_id().alias("text_id"),
            "abusive",
            any_hit().alias("caught"),
            mask_hits("text", mask="\n").alias("rest"),
        )
    )
    review_cols = ["text_id", "abusive", "caught"]
    # Skip single letters: they match too broadly and are often fragments of an obfuscated term.
    words = explode_words(labeled, "rest", set_phrases=True).filter(
        col("word").rlike(r"\S\S")
    )
    phrases = words.select(*review_cols, col("word").alias("candidate"))
    obfuscated = _find_obfuscated_terms(labeled, known_terms).select(
        *review_cols, "candidate", "resembles"
    )
    abusive = col("abusive_reviews")
    benign = col("fine_reviews")
    is_obfuscated = col("resembles").isNotNull()
    return (
        obfuscated.unionByName(phrases, allowMissingColumns=True)
        .groupBy(*review_cols, "candidate")
        .agg(F.min("resembles").alias("resembles"))
        .groupBy("candidate")
        .agg(
            F.min("resembles").alias("resembles"),
            count_if("abusive").alias("abusive_reviews"),
            count_if(~col("abusive")).alias("fine_reviews"),
            count_if(col("abusive") & ~col("caught")).alias("missed_reviews"),
        )
        .withColumn("confidence", _wilson_lower_bound(abusive, abusive + benign))
        .filter(
            when(is_obfuscated, abusive > benign).otherwise(
                col("confidence") >= min_confidence
            )
        )
        .join(known_terms.toDF("candidate"), "candidate", "left_anti")
        .withColumn("kind", when(is_obfuscated, "disguise").otherwise("phrase"))
    )


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct reviews per word and posting day."""
    words = explode_words(read_dataset(spark, data_dir, "order_reviews"), "ai_review")
    return words.groupBy(to_date("posted_at").alias("day"), "word").agg(
        count("*").alias("occurrences"), count_distinct("review_id").alias("reviews")
    )


def new_term_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases and obfuscated spellings that indicate abuse but are not on any word list."""
    reviews = read_dataset(spark, data_dir, "order_reviews")
    return propose_terms(reviews, WordLists.from_dataset(spark, data_dir))


def _segment_runs(runs: DataFrame) -> DataFrame:
    """Segment each distinct `run` into `words`, weighting it by its document frequency, `texts`."""
    tokens = regexp_extract_all("run", lit(f"{_IDEOGRAPH}|[^ ]+"), 0)

    def build_trigram(token: Column, index: Column) -> Column:
        left, right = (
            empty_if_null(get("units", index + offset)) for offset in (-1, 1)
        )
        return struct(index, left, token, right)

    # Key by digest to avoid copying the full run into every token's row.
    trigrams = runs.withColumns({"digest": unhex(md5("run")), "units": tokens}).select(
        "digest",
        "texts",
        inline(transform("units", build_trigram)).alias(
            "position", "left", "unit", "right"
        ),
    )

    def is_predicted_by(*bigram: str) -> Column:
        # Each bigram's window has at most one row per vocabulary entry. Counts are discounted by
        # one because a single occurrence is not enough evidence.
        return col("seen") - 1 >= MIN_COHESION * F.sum("seen").over(
            Window.partitionBy(*bigram)
        )

    cohesion = (
        trigrams.groupBy("left", "unit", "right")
        .agg(F.sum("texts").alias("seen"))
        .withColumn("holds_right", is_predicted_by("left", "unit"))
        .withColumn("holds_left", is_predicted_by("unit", "right"))
    )
    separator = when(col("places")[0]["unit"].rlike(_IDEOGRAPH), "").otherwise(" ")

    def prepend_delimiter(token: Column, index: Column) -> Column:
        is_cohesive = token["holds_left"] | get("places", index - 1)["holds_right"]
        delimiter = when(index == 0, "").when(is_cohesive, col("space")).otherwise("\n")
        return concat(delimiter, token["unit"])

    token_struct = struct("position", "unit", "holds_left", "holds_right")
    return (
        skew_join(trigrams, cohesion, "left", "unit", "right")
        .groupBy("digest")
        .agg(sort_array(collect_list(token_struct)).alias("places"))
        .withColumn("space", separator)
        .select(
            expr("array_join(places.unit, space)").alias("run"),
            split(array_join(transform("places", prepend_delimiter), ""), "\n").alias(
                "words"
            ),
        )
    )


def _split_long_phrases(runs: DataFrame) -> DataFrame:
    """Re-segment any Chinese `words` of each `run` that are longer than `MAX_WORD_LENGTH`.

    N-grams are counted over distinct words, so repetition doesn't affect the scores. A position is
    more likely to be a boundary the more often its two adjacent ideographs occur separately.
    """
    chinese = runs.select(explode("words").alias("word")).filter(
        col("word").rlike(_IDEOGRAPH)
    )
    vocabulary = chinese.distinct().withColumn("digest", unhex(md5("word")))
    ngrams = explode(concat(char_ngrams("word", 1), char_ngrams("word", 2))).alias(
        "part"
    )
    counts = vocabulary.select(ngrams).groupBy("part").count()

    phrases = vocabulary.filter(length("word") > MAX_WORD_LENGTH)
    bigram = col("pair")
    # The boundary score is log(left count * right count / bigram count ** 2).
    left = bigram.substr(1, 1)
    right = bigram.substr(2, 1)
    factors = stack(lit(3), left, lit(1), right, lit(1), bigram, lit(-2))
    bigrams = phrases.select(
        "digest", posexplode(char_ngrams("word", 2)).alias("place", "pair")
    )
    boundary_scores = (
        skew_join(
            bigrams.select("digest", "place", factors.alias("part", "power")),
            counts,
            "part",
        )
        .groupBy("digest", "place")
        .agg(F.round(F.sum(col("power") * log("count")), 6).alias("loose"))
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("place", "loose")))["loose"].alias("loose"))
    )
    segmentation = _best_segmentation(col("word"), col("loose")).alias("cut")
    splits = phrases.join(boundary_scores, "digest").select("word", segmentation)

    digest = unhex(md5("run")).alias("digest")
    resegmented = (
        skew_join(
            runs.select(digest, explode("words").alias("word")),
            splits,
            "word",
            how="left",
        )
        .groupBy("digest")
        .agg(flatten(collect_list(coalesce("cut", array("word")))).alias("words"))
    )
    return runs.select("run", digest).join(resegmented, "digest").drop("digest")


def _best_segmentation(phrase: Column, boundary_scores: Column) -> Column:
    """Return the segmentation that maximizes the sum of boundary scores and word length priors."""

    def segment(text: str, scores: list[float]) -> list[str]:
        mean = sum(scores) / len(scores)
        gain = [0, *(score - mean for score in scores), 0]
        # For each prefix: its best segmentation's score and the start index of the last word.
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            candidates = []
            for start in range(max(end - max(LENGTH_PRIOR), 0), end):
                # Break ties by placing words of unusual length in the interior of the phrase.
                weight = 1.1 if start == 0 or end == len(text) else 1
                prior = weight * LENGTH_PRIOR[end - start]
                candidates.append((best[start][0] + prior + gain[end], start))
            best.append(max(candidates))
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    @arrow_udf("array<string>")
    def segment_udf(texts: pa.Array, scores: pa.Array) -> pa.Array:
        return pa.array(
            map(segment, texts.to_pylist(), scores.to_pylist()), pa.list_(pa.string())
        )

    return segment_udf(phrase, boundary_scores)


def _find_obfuscated_terms(labeled: DataFrame, known_terms: DataFrame) -> DataFrame:
    """Find substrings of `rest` that match a listed term once filler characters are removed."""
    normalized_terms = (
        known_terms.groupBy(regexp_replace("term", _FILLER, "").alias("letters"))
        .agg(F.min("term").alias("resembles"))
        .filter(length("letters") > 1)
        .withColumnRenamed("letters", "term")
    )
    pattern = array_join(char_ngrams("term", 1), f"{_FILLER}*")
    return (
        Matcher(normalized_terms)
        .with_hits(labeled, regexp_replace("rest", _FILLER, ""))
        .select("*", inline("hits"))
        .withColumn("candidate", explode(regexp_extract_all("rest", pattern, 0)))
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _CONFIDENCE_Z
    margin = z * sqrt(successes / trials * (trials - successes) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)
