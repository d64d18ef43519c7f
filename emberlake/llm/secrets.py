"""Detect credentials in text using only built-in Spark functions.

Regex patterns match well-known secret formats. In addition, every long run of characters from one
class is a candidate. It is reported if the Shannon entropy of any sliding window over it reaches
the class's threshold, unless it matches an allowlist.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.rows import any_of, evaluate_once
from emberlake.llm.frames import select_texts_with_id


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for a known secret format.

    Capture group ``group`` holds the secret. It must end the match and have at least ``min_length``
    characters. The reported span covers that group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: an ASCII alphabet, a sliding ``window`` size and a threshold in ``bits``."""

    kind: str
    alphabet: str
    window: int
    bits: float

    def __post_init__(self):
        if not (self.alphabet.isascii() and 1 <= self.window <= 255):
            raise ValueError(
                "Expected an ASCII alphabet and a window of 1 to 255 characters"
            )

    @property
    def regex(self) -> str:
        """Regex matching runs of at least ``window`` characters from the alphabet."""
        charset = "".join(
            char if char.isalnum() else f"\\{char}" for char in self.alphabet
        )
        return f"(?<![{charset}])[{charset}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.05),
    CharacterClass("entropy_alnum", string.ascii_letters + string.digits, 20, 3.7),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 32, 4.3
    ),
)

# Known false positives: words and identifiers, numbers, UUIDs, placeholders and alphabets.
ALLOWED_VALUES = (
    r"^[A-Z_/+-]+$",
    r"^(?!.*[A-Z]{3})[A-Za-z_/+-]+$",
    r"^[0-9_/+-]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|redacted|abcdefgh|0123456789",
)

# Prefixes that identify checksums, commit ids and embedded images.
ALLOWED_CONTEXTS = (
    r"""(?i)\b(sha-?\d+|md5|checksum|commit|etag|integrity)["']?[ :=-]*["']?\z""",
    r";base64,\z",
)

_CONTEXT_CHARS = 32
_FIXED_POINT_SCALE = 1 << 40


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Compute the maximum sliding-window Shannon entropy, in bits, of a run from ``char_class``.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``. Each
    step updates two counts and their two terms in the sum. The sum uses fixed-point arithmetic so
    rounding errors do not accumulate. The counts are stored as the code points of a string, which
    lets Spark replace a single entry cheaply.
    """
    width = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(width + 2)
    ]
    deltas = F.lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<long>"
    )

    def build_steps(data: Column) -> Column:
        def symbol_at(position: Column) -> Column:
            character = F.substring(data, position, 1).cast("string")
            return F.instr(F.lit(char_class.alphabet), character)

        def build_step(position: Column) -> Column:
            outgoing = F.when(position > width, symbol_at(position - width)).otherwise(
                0
            )
            return F.struct(
                symbol_at(position).alias("enters"), outgoing.alias("leaves")
            )

        return F.transform(F.sequence(F.lit(1), F.length(data)), build_step)

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        in_count, out_count = (
            F.ascii(F.substring(counts, pos, 1)) for pos in (incoming, outgoing)
        )
        is_filling = outgoing == 0
        incremented = F.overlay(counts, F.char(in_count + 1), incoming)
        new_counts = F.when(is_filling, incremented).otherwise(
            F.overlay(incremented, F.char(out_count - 1), outgoing)
        )
        out_delta = F.when(is_filling, 0).otherwise(deltas[out_count - 1])
        total = state["total"] + deltas[in_count] - out_delta
        min_total = F.when(is_filling, total).otherwise(F.least(state["lowest"], total))
        new_state = F.struct(
            new_counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )
        return F.when(incoming == outgoing, state).otherwise(new_state)

    # Bind the bytes to a lambda argument so they are copied once rather than once per character.
    steps = F.transform(F.array(candidate.cast("binary")), build_steps)[0]
    initial_state = F.struct(
        F.lit("\0" * len(char_class.alphabet)).alias("counts"),
        F.lit(0).cast("long").alias("total"),
        F.lit(0).cast("long").alias("lowest"),
    )
    min_total = F.aggregate(steps, initial_state, slide_window)["lowest"]
    return math.log2(width) - min_total / (width * _FIXED_POINT_SCALE)


def _find_matches(texts: DataFrame, regexes: Sequence[str]) -> DataFrame:
    """Return every regex ``match`` with its ``rule`` index, ``end`` and preceding ``context``.

    Spark's functions do not return match offsets, so these are computed as a running sum of match
    and gap lengths. Only the matches are shuffled, never the full texts.
    """
    rule_matches = F.array(
        *[F.regexp_extract_all("text", F.lit(regex), 0) for regex in regexes]
    )
    gaps = F.split("text", F.lit(list(regexes))[F.col("rule")])
    match_structs = F.zip_with(
        "matches",
        gaps,
        lambda match, gap: F.struct(
            match.alias("match"),
            (F.length(gap) + F.length(match)).alias("step"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("context"),
        ),
    )
    offset_window = Window.partitionBy("doc_id", "version", "rule").orderBy("number")
    return (
        texts.select(
            "doc_id", "text", F.posexplode(rule_matches).alias("rule", "matches")
        )
        .filter(F.size("matches") > 0)
        .select(
            "doc_id",
            "rule",
            F.xxhash64("text").alias("version"),
            match_structs.alias("pieces"),
        )
        .select(
            "doc_id",
            "rule",
            "version",
            F.posexplode_outer("pieces").alias("number", "piece"),
        )
        .select("doc_id", "rule", "version", "number", "piece.*")
        .filter(F.col("match").isNotNull())
        .repartition("doc_id")
        .distinct()
        .withColumn("end", F.sum("step").over(offset_window))
    )


def find_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed_values: Sequence[str] = ALLOWED_VALUES,
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS,
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``kind``, ``start``, ``end`` and peak ``entropy``.

    Offsets are zero-based code points, end exclusive. Each pattern yields its leftmost
    non-overlapping matches, with null entropy. The allowlist regexes suppress only entropy
    findings: ``allowed_values`` is searched in the candidate and ``allowed_contexts`` in the 32
    characters before it. A candidate flagged by several classes is reported once, with its widest
    span and the first class that matches that span.

    Texts of any length are scanned in full; null and empty texts have no findings. Duplicate rows
    with the same id are reported once. Rows with a null id are dropped.
    """
    rules = [*patterns, *classes]
    matches_df = _find_matches(
        select_texts_with_id(documents), [rule.regex for rule in rules]
    )
    is_allowed = any_of(
        [F.col("match").rlike(regex) for regex in allowed_values]
        + [F.col("context").rlike(regex) for regex in allowed_contexts]
    )

    def score_match(rule: SecretPattern | CharacterClass) -> Column:
        if isinstance(rule, SecretPattern):
            score = F.length(F.regexp_extract("match", rule.regex, rule.group))
            length = F.length("match") if rule.whole_match else score
            threshold = rule.min_length
        else:
            length = F.length("match")
            score = F.when(~is_allowed, peak_entropy(F.col("match"), rule))
            threshold = rule.bits
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            (F.col("end") - length).alias("start"),
            score.cast("double").alias("value"),
            F.lit(float(threshold)).alias("least"),
        )

    scored = F.coalesce(
        *[F.when(F.col("rule") == i, score_match(r)) for i, r in enumerate(rules)]
    )
    is_entropy_rule = F.col("rule") >= len(patterns)
    span_window = Window.partitionBy("doc_id", "version").orderBy(
        "start", F.desc("end"), "rule"
    )
    max_prev_end = F.max(F.when(is_entropy_rule, F.col("end"))).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.select(
            "doc_id", "version", "rule", "end", evaluate_once(scored).alias("found")
        )
        .select("*", "found.*")
        .filter(F.col("value") >= F.col("least"))
        .withColumn(
            "is_covered", any_of([is_entropy_rule & (max_prev_end >= F.col("end"))])
        )
        .filter(~F.col("is_covered"))
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            F.when(is_entropy_rule, F.col("value")).alias("entropy"),
        )
    )
