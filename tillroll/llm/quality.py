"""Quality rules that compare document histograms with per-language reference distributions.

Prose has a stable distribution of character classes and common words, unlike all-caps text, leftover
markup and keyword lists. A document is kept if both histograms are within a Jensen-Shannon distance
threshold of a language's reference. Only built-in Spark functions are used.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log2,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.columns import (
    WORD_PATTERN,
    bind_once,
    typed_literal,
    indices,
    text_or_empty,
    document_struct,
    words,
)

# Two more character classes are implicit: whitespace and all other characters.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{M}"
_RARER_CLASSES = (r"\p{Lu}", r"\p{N}", r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]""")
_CLASS_COUNT = len(_RARER_CLASSES) + 3
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3

_REFERENCES_TYPE = "array<struct<lang:string,class_shares:array<double>,words:array<string>,word_shares:array<double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common word distributions. The last word bin covers all other words."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept.

    A small sample can deviate from its source distribution by chance alone. Each distance check is
    therefore skipped below its minimum length. Otherwise, the threshold is relaxed by
    ``noise_allowance`` times the divergence expected from sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.22
    min_class_length: int = 100
    min_word_length: int = 50
    noise_allowance: float = 2.0


def fit_references(
    docs: DataFrame,
    common_words: int = 12,
    min_words: int = 50,
    max_languages: int = 500,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` from counts aggregated over its prose-like documents.

    To keep large volumes of junk from skewing the reference, a document only counts if it has at least
    ``min_words`` words, at least 20% of them distinct, and mostly plain letters. Rows with a null
    language or text are ignored. References are embedded in the query plan as a literal, so more
    than ``max_languages`` languages raise ``ValueError``.
    """
    prose_df = (
        docs.filter("lang is not null")
        .select(
            "lang", inline(transform(array(words(col("text"))), _words_and_classes))
        )
        .filter(
            (size("words") >= min_words)
            & (5 * size(array_distinct("words")) >= size("words"))
        )
        .filter(col("classes")[0] >= 0.6 * _array_sum(col("classes")))
    )
    # Prepend each document's totals to its words as numbered placeholder terms to aggregate both in one pass.
    is_total_term = col("place") < _CLASS_COUNT + 1
    terms = concat(lit([str(index) for index in range(_CLASS_COUNT + 1)]), "words")
    counts_df = (
        prose_df.withColumn("totals", array_append("classes", size("words")))
        .select("lang", "totals", posexplode(terms).alias("place", "term"))
        .groupBy("lang", is_total_term.alias("tallied"), "term")
        .agg(
            F.sum(when(is_total_term, col("totals")[col("place")]).otherwise(1)).alias(
                "count"
            )
        )
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("lang", "tallied").orderBy(desc("count"), "term")
            ),
        )
        .filter(col("rank") <= max(common_words, _CLASS_COUNT + 1))
        .filter(col("tallied") | (col("rank") <= common_words))
    )
    totals = defaultdict(dict)
    top_words = defaultdict(dict)
    max_rows = max_languages * (common_words + _CLASS_COUNT + 1)
    for lang, is_total, term, count, _ in counts_df.sort("lang", "rank").take(
        max_rows + 1
    ):
        (totals if is_total else top_words)[lang][term] = count
    if len(totals | top_words) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")

    def build_reference(lang: str) -> LanguageReference:
        *class_counts, word_total = (
            totals[lang][str(index)] for index in range(_CLASS_COUNT + 1)
        )
        word_counts = [
            *top_words[lang].values(),
            word_total - sum(top_words[lang].values()),
        ]
        class_shares = [count / sum(class_counts) for count in class_counts]
        return LanguageReference(
            lang,
            class_shares,
            list(top_words[lang]),
            [count / word_total for count in word_counts],
        )

    return [build_reference(lang) for lang in sorted(totals)]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each ``document``, in one pass without a shuffle.

    The metrics count words (``n_words``), code points in words (``word_chars``), symbols
    (``n_symbols``), lines that contain a word and duplicate an earlier line (``n_dup_lines``) and
    words in a repeated trigram (``n_repeat_words``). ``base_failed`` flags documents with too few
    words or too much repetition. ``class_distance`` and ``word_distance`` are measured against the
    best-fitting reference, ``nearest_lang``, so a null or incorrect ``lang`` has no effect.

    Null or empty texts have zero counts and fail. Long texts are not truncated. Each row, including
    duplicates, is evaluated on its text alone, and empty input returns no rows. Ties between
    references are broken by language name. Without references, the distances are null and only the
    count-based rules apply.
    """
    # Use a generator so that Catalyst does not recompute the metrics for each use in a filter.
    metrics = transform(
        array(words(col("text"))), lambda found: _compute_metrics(found, references)
    )
    metrics_df = docs.select(document_struct(), inline(metrics)).select(
        "*", "nearest.*"
    )
    n_words = col("n_words")

    def is_outlier(
        distance_column: str,
        threshold: float,
        length: Column,
        min_length: int,
        bins: Column | int,
    ) -> Column:
        noise = (bins - 1) / (8 * math.log(2) * greatest(length, lit(1)))
        exceeds_threshold = col(distance_column) > sqrt(
            threshold**2 + rules.noise_allowance * noise
        )
        return (length >= min_length) & coalesce(exceeds_threshold, lit(False))

    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    class_failed = is_outlier(
        "class_distance",
        rules.max_class_distance,
        col("length"),
        rules.min_class_length,
        _CLASS_COUNT,
    )
    word_failed = is_outlier(
        "word_distance",
        rules.max_word_distance,
        n_words,
        rules.min_word_length,
        col("word_bins"),
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | class_failed | word_failed),
    }
    return metrics_df.withColumns(flags).drop("nearest", "length", "word_bins")


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the distance (0 to 1) between a histogram and a distribution, or null if the histogram is empty."""

    def divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0.0)
                for prob in (p, q)
            )
            / 2
        )

    def distance(observed: Column, total: Column) -> Column:
        terms = zip_with(
            transform(observed, lambda count: count / total), probabilities, divergence
        )
        return when(total > 0, sqrt(greatest(_array_sum(terms), lit(0.0))))

    return bind_once(
        counts,
        lambda observed: bind_once(
            _array_sum(observed), lambda total: distance(observed, total)
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _words_and_classes(found: Column) -> Column:
    return struct(found.alias("words"), _class_counts(found).alias("classes"))


def _class_counts(found: Column) -> Column:
    """Count characters by class, in order: plain letters, whitespace, each rarer class and all others."""

    def build_counts(word_chars: Column, rest: Column) -> Column:
        rare_counts = [regexp_count(rest, lit(pattern)) for pattern in _RARER_CLASSES]
        counts = array(
            word_chars - F.length(rest), F.length(text) - word_chars, *rare_counts
        )
        return bind_once(
            counts,
            lambda known: array_append(
                known, F.length(text) - _array_sum(known).cast("int")
            ),
        )

    # The ASCII pattern runs first because it removes most characters without Unicode table lookups.
    text = text_or_empty()
    rare_chars = regexp_replace(
        regexp_replace(text, "[a-z ]+", ""), rf"[{_PLAIN_LETTERS}\x09-\x0D]+", ""
    )
    return bind_once(
        F.length(concat_ws("", found)),
        lambda chars: bind_once(rare_chars, lambda rest: build_counts(chars, rest)),
    )


def _compute_metrics(found: Column, references: Sequence[LanguageReference]) -> Column:
    text = text_or_empty()
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    vocabulary = sorted({word for reference in references for word in reference.words})
    word_counts = bind_once(
        sort_array(F.filter(found, lambda word: word.isin(vocabulary))), _run_lengths
    )

    def build_metrics(class_counts: Column) -> Column:
        counts = {
            "n_words": size(found),
            "word_chars": F.length(text) - class_counts[1],
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(found),
            "length": _array_sum(class_counts),
        }
        nearest = bind_once(
            word_counts,
            lambda freqs: _nearest_reference(
                class_counts, freqs, size(found), references
            ),
        )
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            nearest.alias("nearest"),
        )

    return bind_once(_class_counts(found), build_metrics)


def _run_lengths(ascending: Column) -> Column:
    """Map each distinct element of a sorted array to its count."""

    def build_count_map(run_ends: Column) -> Column:
        lengths = transform(
            run_ends,
            lambda end, index: end - coalesce(get(run_ends, index - 1), lit(-1)),
        )
        return map_from_arrays(transform(run_ends, lambda end: ascending[end]), lengths)

    def is_run_end(index: Column) -> Column:
        return ~ascending[index].eqNullSafe(get(ascending, index + 1))

    return bind_once(F.filter(indices(size(ascending)), is_run_end), build_count_map)


def _count_repeated_words(found: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting by hash makes equal n-grams adjacent.

    Integers sort much faster than pairs, so the first pass packs half of each hash and the n-gram's
    start index into one integer. Only n-grams that match on that half are compared by full hash.
    """
    offsets = range(_REPEAT_WINDOW)

    def hash_ngram(start: Column) -> Column:
        return xxhash64(*(found[start + offset] for offset in offsets))

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(hash_ngram(start), 32).bitwiseOR(start)

    def to_full_hash_pair(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1)
        return array(hash_ngram(start.cast("int")), start)

    packed_keys = transform(
        indices(size(found) - _REPEAT_WINDOW + 1), pack_hash_and_start
    )
    candidates = _filter_duplicate_entries(
        packed_keys, lambda packed_key: shiftright(packed_key, 32)
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, to_full_hash_pair), lambda pair: pair[0]
    )
    spans = transform(
        duplicates, lambda pair: array(*(pair[1] + offset for offset in offsets))
    )
    return size(array_distinct(flatten(spans)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. The key must be a prefix of the entry."""

    def keep_duplicates(ascending: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(get(ascending, index - 1)), key(get(ascending, index + 1))
            )

        return F.filter(ascending, has_duplicate_key)

    return bind_once(sort_array(entries), keep_duplicates)


def _nearest_reference(
    class_counts: Column,
    word_counts: Column,
    n_words: Column,
    references: Sequence[LanguageReference],
) -> Column:
    """Return the distances to the reference that minimises their sum. ``word_counts`` maps common words to counts."""

    def compute_distances(reference: Column) -> Column:
        top_counts = transform(
            reference["words"], lambda word: coalesce(word_counts[word], lit(0))
        )
        histogram = bind_once(
            top_counts,
            lambda counts: concat(
                counts, array(n_words - _array_sum(counts).cast("int"))
            ),
        )
        return struct(
            reference["lang"].alias("nearest_lang"),
            jensen_shannon_distance(class_counts, reference["class_shares"]).alias(
                "class_distance"
            ),
            jensen_shannon_distance(histogram, reference["word_shares"]).alias(
                "word_distance"
            ),
            size(reference["word_shares"]).alias("word_bins"),
        )

    def add_sort_key(fit: Column) -> Column:
        return struct(
            (fit["class_distance"] + fit["word_distance"]).alias("sum"),
            fit.alias("fit"),
        )

    fits = transform(
        typed_literal(
            [asdict(reference) for reference in references], _REFERENCES_TYPE
        ),
        compute_distances,
    )
    return when(n_words > 0, array_min(transform(fits, add_sort_key))["fit"])
