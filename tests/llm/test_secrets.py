"""Test secret scanning against a pure Python reference. All credentials are fake."""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from emberlake.llm.queries import secret_scan
from emberlake.llm.secrets import CHARACTER_CLASSES, find_secrets, peak_entropy
from tests.llm.support import make_corpus
from tests.support import executed_plan, rows, table

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
RANDOM_KEY = "q7Zx2LmP9vRt4KbW8nYc3HdJ6sFg1TuE"


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, width = Random(1), characters.window
    sizes = [(1, width), (2, width + 1), (9, 70), (64, width), (64, 2000)]
    runs = [
        "".join(rng.choices(characters.alphabet[-n_symbols:], k=length))
        for n_symbols, length in sizes
    ]
    entropy_df = table(spark, zip(runs), "run string").withColumn(
        "bits", peak_entropy(F.col("run"), characters)
    )
    for run, bits in rows(entropy_df):
        windows = (run[i : i + width] for i in range(len(run) - width + 1))
        assert bits == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_pattern_matches_use_code_point_offsets(spark):
    rng = Random(2)
    parts = ["Token", "api_key", "ſecret", "=", ": '", '"', " ", "😀", "\n"]
    parts += ["AKIA", "Q7" * 8, "0a" * 6, "x"]
    texts = ["".join(rng.choices(parts, k=length)) for length in [60] * 200 + [100_000]]
    expected = [
        (doc_id, kind, *match.span(1))
        for doc_id, text in enumerate(texts)
        for kind, regex, min_length in SECRET_PATTERNS
        for match in re.finditer(regex, text)
        if len(match[1]) >= min_length
    ]
    secrets_df = find_secrets(make_corpus(spark, list(enumerate(texts))), classes=())
    assert rows(secrets_df, "doc_id", "kind", "start", "end") == sorted(expected)
    assert {kind for _, kind, *_ in expected} == {"assign", "access", "hex"}


def test_entropy_detects_standalone_keys_unless_allowlisted(spark):
    non_secrets = [
        "AbstractSingletonProxyFactoryBeanBuilder",
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1d2e3b4a59",
        f"data:image/png;base64,{RANDOM_KEY}",
        f"sha256: {RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        string.ascii_letters + string.digits,
        "A1" * 40,
    ]
    texts = [f"é {RANDOM_KEY}.", "GH" * 50_000 + RANDOM_KEY, *non_secrets]
    secrets_df = find_secrets(make_corpus(spark, list(enumerate(texts))))
    assert rows(secrets_df) == [
        (0, "entropy_alnum", 2, 34, pytest.approx(math.log2(20))),
        (1, "entropy_alnum", 0, 100_032, pytest.approx(math.log2(20))),
    ]
    assert "Python" not in executed_plan(secrets_df)


def test_report_sorts_spans_and_handles_null_empty_and_duplicate_documents(
    spark, tmp_path
):
    secret_text = f"token=AKIA{'B' * 16} passwd=short {RANDOM_KEY}"
    texts = [
        (1, secret_text),
        (1, secret_text),
        (2, None),
        (3, ""),
        (None, secret_text),
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:0:26,access:6:26"
    empty_digest = sha256(b"").hexdigest()
    assert rows(secret_scan(spark, str(tmp_path))) == [
        *[
            (
                1,
                1,
                1,
                0,
                sha256(pattern_spans.encode()).hexdigest(),
                f"{pattern_spans},entropy_alnum:40:72",
            )
        ]
        * 2,
        (2, 0, 0, 0, empty_digest, ""),
        (3, 0, 0, 0, empty_digest, ""),
    ]


def test_report_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    text = f"😀 API_KEY = '{'0a' * 12}' password: 12345 secret=123456"
    make_corpus(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:2:37,hex:13:37,assign:55:68"
    assert rows(secret_scan(spark, str(tmp_path))) == [
        (1, 2, 0, 1, sha256(pattern_spans.encode()).hexdigest(), pattern_spans)
    ]
