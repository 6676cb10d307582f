"""Tests that regex spans match a brute-force scan and the Markov models distinguish unseen keys from identifiers.

All passwords, tokens and keys in this file are fake test data.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from stockwarden.llm.queries import document_secrets
from stockwarden.llm.secret_scan import (
    RandomnessModel,
    find_secrets,
    build_training_samples,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, sort_rows, read_table_rows
from tests.support import get_physical_plan, collect_rows

# Secret type -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force_secret_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_doc(secrets_df) -> list[tuple]:
    return sort_rows(
        [
            (doc_id, [tuple(span.values()) for span in spans])
            for doc_id, spans in collect_rows(secrets_df)
        ]
    )


@pytest.fixture(scope="module")
def model(spark, sample_source):
    return RandomnessModel.train(
        build_training_samples(spark.read.parquet(f"{sample_source}/documents.parquet"))
    )


def test_pattern_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["token", "API_KEY", "Paſswd", "secret'", " ", "=", ": ", '"', "🙂"]
    fragments += ["AKIA", "Z9" * 4, "0af" * 4, "abcde", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = swallowed by the short match before it",
        "🙂é password: 12345 passwd='123456'",
        f"AKIA{'X' * 15} AKIA{'X' * 16} {'f' * 23} apikey={'f' * 24}",
        f"é{'0' * 24} " * 700,
        *("".join(rng.choices(fragments, k=60)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, texts[9]), (9, texts[9])]
    untrained_model = RandomnessModel.train(build_training_samples(make_df(spark, [])))
    secrets_df = find_secrets(make_df(spark, rows), untrained_model)
    assert collect_spans_by_doc(secrets_df) == sort_rows(
        [(doc_id, brute_force_secret_spans(text)) for doc_id, text in rows]
    )
    assert collect_rows(find_secrets(make_df(spark, []), untrained_model)) == []


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.hexdigits[:16],
        string.ascii_lowercase + string.digits,
    ]
    words = "order retention handler station thread internal header table stream the on string".split()
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 48)))
        for _ in range(300)
    ]
    identifiers = [rng.choice("_-/").join(rng.choices(words, k=4)) for _ in range(200)]
    identifiers += [
        "".join(map(str.title, rng.choices(words, k=4))) for _ in range(100)
    ]
    labeled_df = make_df(
        spark,
        [(value, value in keys) for value in keys + identifiers],
        "value string, is_secret boolean",
    )
    assert (
        labeled_df.where(
            (model.randomness(col("value")) >= 0.5) != col("is_secret")
        ).count()
        <= 12
    )


def test_model_detects_key_not_matched_by_any_pattern(spark, model):
    text = "🙂 use x7Qp2LmZ9vKc4RbT8wYj3NfG in the_thread_retention_handler, call 0044-1234-5678-9012-3456"
    assert collect_spans_by_doc(find_secrets(make_df(spark, [(1, text)]), model)) == [
        (1, [("random", 6, 30)])
    ]


def test_scans_sample_documents_without_python_udfs_or_shuffle(spark, sample_source):
    secrets_df = document_secrets(spark, sample_source)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(secrets_df))
    texts = dict(read_table_rows(sample_source, "documents", "doc_id", "text"))
    for doc_id, *counts, digest, spans, _ in collect_rows(secrets_df):
        expected = [
            ":".join(map(str, span))
            for span in brute_force_secret_spans(texts.pop(doc_id), whole_matches=True)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(tuple(PATTERNS))
        ] == expected
    assert not texts


def test_reported_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = [
        ("🙂é Password: 12345 PASSWD='123456'", [1, 0, 0], "assign:19:33"),
        (f'token = "{"f" * 24}"', [1, 0, 1], "assign:0:33,hex:9:33"),
        (f"api_key=AKIA{'7' * 24}", [1, 1, 1], "assign:0:36,access:8:36,hex:12:36"),
        (None, [0, 0, 0], ""),
    ]
    docs_df = make_df(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    secrets_df = document_secrets(spark, str(tmp_path))
    assert sorted(
        collect_rows(
            secrets_df,
            "doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
            "spans",
        )
    ) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
