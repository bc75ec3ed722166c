"""Line-level quality filtering: drop lines that fail a rule, then reject documents that lost too much text.

All logic is a single column expression per document, so the job runs in the JVM without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import quoted
from bidlens.llm.frames import WORD_PATTERN, let, sanitize_text

RULES = ("navigation", "boilerplate", "punctuation")

# Lines that consist only of one of these labels are classified as navigation.
NAVIGATION_LABELS = (
    "back to top",
    "continue reading",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)

# Short lines that contain one of these phrases are classified as boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!?~^={}\\]"
_SENTENCE_MARK = "[.!?…。！？؟।]"
_MENU_SEPARATOR = "[|»›•·>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level rules and the document-level filter."""

    menu_item_chars: int = 30
    boilerplate_line_chars: int = 160
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_noise_share: float = 0.15
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null. Blank lines pass.

    - navigation: three or more short items between menu separators, or a standalone menu label.
    - boilerplate: a short line containing a boilerplate phrase. Longer paragraphs are exempt.
    - punctuation: no sentence-ending punctuation, or a high ratio of symbols and exclamation marks.
    """
    return let(
        F.length(line), lambda line_length: _first_failed_rule(line, line_length, rules)
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per document with its quality metrics, ``clean_text`` and a ``kept`` flag.

    Metrics are computed on the input text: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by 5-grams that occur more than once). ``base_failed`` flags
    texts with too few words, including null and empty texts, or too many repeated words. Any other
    text is kept unless ``lost_share``, the fraction of its characters in failed lines, is too high.
    Rows are evaluated independently, so ids and duplicate rows don't affect the result.
    """
    return docs.select(
        F.col("doc_id").cast("long"),
        F.inline(_build_assessment(sanitize_text(), rules)),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass `assess_quality`, with their failed lines removed.

    All columns are preserved. ``n_chars``, if present, is recomputed from the cleaned text.
    """
    assessed = docs.select(
        F.struct("*").alias("_row"), F.inline(_build_assessment(sanitize_text(), rules))
    )
    overrides = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    columns = (
        overrides.get(c, F.col(f"_row.{quoted(c)}")).alias(c) for c in docs.columns
    )
    return assessed.filter("kept").select(*columns)


def _first_failed_rule(
    line: Column, line_length: Column, rules: QualityRules
) -> Column:
    def is_menu(item_count: Column) -> Column:
        is_quotation = line.contains("«")
        return (
            (item_count >= 3)
            & (line_length <= item_count * rules.menu_item_chars)
            & ~is_quotation
        )

    def is_noisy(noise_count: Column) -> Column:
        return (noise_count >= 3) & (noise_count > line_length * rules.max_noise_share)

    is_label = line.rlike(rf"(?iU)^\W*+{_alternation_pattern(NAVIGATION_LABELS)}\W*+$")
    is_navigation = is_label | let(_count_matches(line, _MENU_SEPARATOR) + 1, is_menu)
    has_phrase = line.rlike(
        rf"(?iU)\b{_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    fails_punctuation = ~line.rlike(_SENTENCE_MARK) | let(
        _count_matches(line, _NOISE), is_noisy
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_navigation, "navigation")
        .when((line_length <= rules.boilerplate_line_chars) & has_phrase, "boilerplate")
        .when(fails_punctuation, "punctuation")
    )


def _build_assessment(text: Column, rules: QualityRules) -> Column:
    """Build the quality assessment as an array containing a single struct.

    Unpacking it with a generator ensures it is evaluated only once, even under a filter.
    """

    def build_result(metrics: Column) -> Column:
        word_stats = metrics["words"]
        line_stats = metrics["lines"]
        too_repetitive = (
            100 * word_stats["repeats"] > rules.max_repeat_percent * word_stats["count"]
        )
        base_failed = (word_stats["count"] < rules.min_words) | too_repetitive
        return F.struct(
            word_stats["count"].alias("n_words"),
            word_stats["chars"].alias("word_chars"),
            _count_matches(text, _SYMBOL).alias("n_symbols"),
            line_stats["duplicates"].alias("n_dup_lines"),
            word_stats["repeats"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (line_stats["lost_share"] <= rules.max_lost_share)).alias(
                "kept"
            ),
            *(line_stats[rule].alias(f"n_{rule}_lines") for rule in RULES),
            line_stats["lost_share"].alias("lost_share"),
            line_stats["clean_text"].alias("clean_text"),
        )

    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("rule")
        )

    word_stats = let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_metrics)
    line_stats = let(F.transform(F.split(text, "\n"), classify_line), _line_metrics)
    return F.transform(
        F.array(F.struct(word_stats.alias("words"), line_stats.alias("lines"))),
        build_result,
    )


def _line_metrics(lines: Column) -> Column:
    def count_chars(subset: Column) -> Column:
        return F.length(F.array_join(subset["text"], ""))

    def count_failures(rule: str) -> Column:
        return _size_as_long(F.filter(lines, lambda line: line["rule"] == rule))

    failed = F.filter(lines, lambda line: line["rule"].isNotNull())
    passed = F.filter(lines, lambda line: line["rule"].isNull())
    non_blank = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        let(
            non_blank,
            lambda texts: _size_as_long(texts) - _size_as_long(F.array_distinct(texts)),
        ).alias("duplicates"),
        *(count_failures(rule).alias(rule) for rule in RULES),
        (count_chars(failed) / F.greatest(count_chars(lines), F.lit(1))).alias(
            "lost_share"
        ),
        F.array_join(passed["text"], "\n").alias("clean_text"),
    )


def _word_metrics(words: Column) -> Column:
    def build_ngram(first_word: Column, index: Column) -> Column:
        return F.concat_ws(
            " ",
            first_word,
            *(words[index + offset] for offset in range(1, _WINDOW_WORDS)),
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    return F.struct(
        _size_as_long(words).alias("count"),
        F.length(F.array_join(words, "")).cast("long").alias("chars"),
        let(F.transform(first_words, build_ngram), _count_repeated_words).alias(
            "repeats"
        ),
    )


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                *(F.get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS))

        zero = F.lit(0).cast("long")
        return F.aggregate(
            F.transform(starts, count_new_words), zero, lambda acc, x: acc + x
        )

    indexed = F.transform(
        ngrams, lambda text, index: F.struct(text.alias("text"), index.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(indexed), find_repeated_starts), count_covered)
    )


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def _count_matches(text: Column, pattern: str) -> Column:
    return _size_as_long(F.regexp_extract_all(text, F.lit(pattern), 0))


def _size_as_long(values: Column) -> Column:
    return F.size(values).cast("long")
