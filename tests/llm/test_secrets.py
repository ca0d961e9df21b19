"""Tests for secret detection and ownership-based classification. All keys and passwords are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

from scanfold.llm import queries
from scanfold.llm.secrets import (
    BASE_RULES,
    find_exposed_owners,
    redact_secrets,
    scan_secrets,
)
from tests.comparing import sort_rows, physical_plan, read_table_rows, to_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def reference_spans(text: str | None, group: int = 1) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def made_up(
    seed: object, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(str(seed)).choices(alphabet, k=length - 1)) + "7"


def scan(spark, rows, **options):
    return scan_secrets(
        table(spark, rows, "doc_id", "text", "source", "repo"),
        repository="repo",
        **options,
    )


def listed(result, *fields):
    rows = result.documents.collect()
    return sort_rows(
        (row.doc_id, [tuple(secret[name] for name in fields) for secret in row.secrets])
        for row in rows
    )


def test_query_matches_reference_regexes_without_python_udfs(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"], group=0)
        counts, serialized_spans = Counter(kind for kind, _, _ in spans), ",".join(
            "%s:%d:%d" % span for span in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(counts[kind] for kind in REFERENCE_RULES),
                digest,
                serialized_spans,
            )
        )
    result_df = queries.document_secrets(spark, sample_dir)
    assert to_sorted_tuples(result_df, *result_df.columns[:6]) == sort_rows(
        expected
    ) and any(row[-1] for row in expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_query_assignment_span_starts_at_label(spark, tmp_path):
    spans_by_text = {
        "😀 Token = 'abcd1234'": "assign:2:19",
        f"secret={'0af3' * 8} AKIA{'Z9' * 6} passwd=short": "assign:0:39,hex:7:39,access:40:56",
        f"AKIA{'Z9' * 6}TOKEN:abcd1234": "access:0:21,assign:16:30",
        None: "",
    }
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(spans_by_text)]
    table(spark, rows, "doc_id", "text", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(spans_by_text.values())
    ]
    assert (
        to_sorted_tuples(
            queries.document_secrets(spark, str(tmp_path)),
            "doc_id",
            "spans",
            "base_sha256",
        )
        == expected
    )


def test_spans_and_ownership_match_brute_force_on_random_texts(spark, as_at_scale):
    rng = random.Random(1)
    fragments = [
        "password",
        "PASSWD",
        "Secret",
        "token",
        "api_key",
        "ApiKey",
        "toKen",
        *"==:: \"'\né😀.",
        "AKIA",
    ]
    fragments += ["token=", "secret: '", "A1B2C3D4", "0af3" * 4, "9c" * 8, "Zq"]
    rows = [
        (
            i,
            "".join(rng.choices(fragments, k=rng.randrange(40))),
            f"owner {i % 7 // 2}",
            f"repo {i % 5}",
        )
        for i in range(1500)
    ]
    result = scan(spark, rows)
    doc_spans = listed(result, "kind", "start", "end")
    assert [
        [span for span in spans if span[0] in REFERENCE_RULES] for _, spans in doc_spans
    ] == [reference_spans(r[1]) for r in rows]

    repos_by_digest = defaultdict(set)
    for _, text, owner, repo in rows:
        for _, start, end in reference_spans(text):
            repos_by_digest[
                hashlib.sha256(text[start:end].encode()).hexdigest()[:32]
            ].add((owner, repo))
    expected = []
    for digest, repos in repos_by_digest.items():
        owner_counts = Counter(sorted(owner for owner, _ in repos))
        ((main_owner, main_count),) = owner_counts.most_common(1)
        expected.append(
            (digest, len(repos), len(owner_counts), main_owner, main_count / len(repos))
        )
    credentials_df = scan(spark, rows, rules=BASE_RULES).credentials
    assert to_sorted_tuples(
        credentials_df,
        "digest",
        "n_repositories",
        "n_owners",
        "main_owner",
        "main_share",
    ) == sort_rows(expected)


def test_verdict_depends_on_distribution_across_owners(spark):
    copied, forked, single_owner = (
        f"token={made_up(name, 20)}" for name in ("copied", "forked", "own")
    )
    rows = [(1, copied, owner, "repo") for owner in ("a", "b", None)]
    rows += [(2, forked, "a", f"repo {i}") for i in range(4)] + [
        (2, forked, owner, "fork") for owner in "bc"
    ]
    rows += [(3, single_owner, "a", "repo")] * 50
    rows += [
        (4, "password = your_password_here", "a", None),
        (5, "secret: aaaabbbb, token = os.environ", "a", None),
    ]
    verdicts = {
        doc_id: [verdict for verdict, in findings]
        for doc_id, findings in listed(scan(spark, rows), "verdict")
    }
    assert verdicts == {
        1: ["example"],
        2: ["live"],
        3: ["live"],
        4: ["placeholder"],
        5: ["placeholder"] * 2,
    }


def test_unlabeled_values_are_classified_by_ownership(spark):
    generated = made_up("generated", 40)
    copied = made_up("copied", 40)
    password = "winter2031garden"
    rows = [
        (1, f"use {generated} to log in", "a", None),
        *((2, f"use {copied}", owner, None) for owner in "abc"),
    ]
    rows += [
        (3, f"password={password}", "a", None),
        (4, f"try {password} or summer2031garden", "b", None),
    ]
    rows += [(5, f"api_key={generated}.", "a", None)]
    assert dict(listed(scan(spark, rows), "kind", "start", "end")) == {
        1: [("bare", 4, 44)],
        2: [],
        3: [("assign", 9, 25)],
        4: [("bare", 4, 20)],
        5: [("assign", 8, 49)],
    }


def test_incremental_scan_matches_full_scan(spark, tmp_path):
    copied = made_up("copied", 40)
    password = "winter2031garden"
    old_rows = [(1, f"token={copied}", owner, None) for owner in ("a", None)] + [
        (2, f"password={password}", "a", "repo")
    ]
    new_rows = [
        (3, f"token={copied}", "b", None),
        (4, f"try {password}", "a", "repo"),
        (5, None, None, None),
    ]
    scan(spark, old_rows).holdings.write.parquet(str(tmp_path / "holdings"))
    incremental_scan = scan(
        spark, new_rows, earlier=spark.read.parquet(str(tmp_path / "holdings"))
    )
    full_scan = scan(spark, old_rows + new_rows)
    assert listed(incremental_scan, "kind", "verdict") == [
        (3, [("assign", "example")]),
        (4, [("bare", "live")]),
        (5, []),
    ]
    assert to_sorted_tuples(incremental_scan.credentials) == to_sorted_tuples(
        full_scan.credentials
    )
    assert to_sorted_tuples(incremental_scan.holdings) == to_sorted_tuples(
        full_scan.holdings
    )


def test_exposed_owners_report_counts_only_live_credentials(spark, as_at_scale):
    copied, forked, single_owner = (
        f"token={made_up(name, 20)}" for name in ("copied", "forked", "own")
    )
    rows = [(1, copied, owner, "repo") for owner in "abc"] + [(2, forked, None, None)]
    rows += [
        (3, f"{forked} {single_owner}", "a", repo)
        for repo in ("one", "one", "two", None)
    ]
    assert to_sorted_tuples(find_exposed_owners(scan(spark, rows))) == sort_rows(
        [(None, 1, 1, 1), ("a", 2, 3, 1)]
    )


def test_detects_and_redacts_known_secret_formats(spark):
    pem_boundary = "-----%s RSA PRIVATE KEY-----"
    cases = {
        "token": ("é %s.", "ghp_" + made_up(1, 36)),
        "url_password": ("😀 db://ann:%s@db.invalid/x", "p!" + made_up(2, 14)),
        "private_key": (
            f"{pem_boundary % 'BEGIN'}\n%s\n{pem_boundary % 'END'}",
            f"{made_up(3, 64)}\n{made_up(4, 30)}==",
        ),
    }
    rows = [
        (i, template % value, "a", None)
        for i, (template, value) in enumerate(cases.values())
    ]
    result = scan(spark, rows)
    assert listed(result, "kind", "verdict") == [
        (i, [(kind, "live")]) for i, kind in enumerate(cases)
    ]
    redacted_df = redact_secrets(table(spark, rows), result)
    assert to_sorted_tuples(redacted_df) == [
        (i, template % "[SECRET]", 1) for i, (template, _) in enumerate(cases.values())
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    keys = [made_up(i, 40, "0123456789abcdef") for i in range(5000)]
    filler = prose(1, 20, "abcéñ😀ghij")
    long_text = "".join(f'{filler} token = "{key}"\n' for key in keys)
    short_text = f"{keys[0]} password=changeme"
    rows = [
        (None, short_text, None),
        (1, None, "a"),
        (2, "", "a"),
        (3, short_text, None),
        (3, short_text, None),
        (3, long_text, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id", "text", "source"),
        "owner",
        "pieces",
        "cuts",
        "n_masked",
    )
    result = scan_secrets(docs_df)
    assert listed(result, "kind", "start", "end") == sort_rows(
        (row[0], reference_spans(row[1])) for row in rows
    )
    redacted_df = redact_secrets(docs_df, result, mask="*")
    redactions = {
        short_text: ("* password=changeme", 1),
        long_text: (f'{filler} token = "*"\n' * 5000, 5000),
    }
    expected = [(doc_id, *redactions.get(text, (text, 0))) for doc_id, text, _ in rows]
    assert to_sorted_tuples(redacted_df, "doc_id", "text", "n_masked") == sort_rows(
        expected
    )
    assert_conflicting_columns_preserved(redacted_df)


def test_empty_input_returns_empty_output(spark):
    result = scan(spark, [])
    assert (
        to_sorted_tuples(result.documents)
        == to_sorted_tuples(result.credentials)
        == to_sorted_tuples(redact_secrets(table(spark, []), result))
        == []
    )
    assert (
        to_sorted_tuples(result.holdings)
        == to_sorted_tuples(find_exposed_owners(result))
        == []
    )
