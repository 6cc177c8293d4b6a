"""All credentials in this module are fake test values and grant no access."""

import base64
import bz2
import gzip
import lzma
import zlib
from hashlib import sha256
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from lanemark.llm import layers
from lanemark.llm.queries import secret_findings
from lanemark.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.builders import by, create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows

FAKE_AWS_KEY = "AKIA" + "MADEUP" * 3
ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\x{byte:02x}" for byte in data).encode(),
    "base64": base64.b64encode,
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}


def spans(text, **kwargs):
    return [finding[:3] for finding in find_secrets(text, **kwargs)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 API_Key" : "madeupmadeup"', [("assign", 14, 26)]),
        ("password=madeupmadeu", []),
        ("token=token = madeupmadeup", []),
        ("to\N{KELVIN SIGN}en=madeupmadeup", []),
        (f"{FAKE_AWS_KEY[:17]} {FAKE_AWS_KEY[:18]}", [("access", 18, 36)]),
        (f"{'a' * 15} {'a' * 16} {'A' * 16}", [("hex", 16, 32)]),
        (f"secret={'0' * 16}", [("assign", 7, 23), ("hex", 7, 23)]),
    ],
)
def test_detection_rules_on_plain_text(text, expected):
    assert spans(text) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(list(ENCODERS)), max_size=3),
    st.sampled_from(["url", "unicode", "base64"]),
)
def test_nested_encodings_are_decoded_and_mapped_to_source_span(
    inner_encodings, outer_encoding
):
    data = f"some words, some words, some words, {FAKE_AWS_KEY}.".encode()
    for encoding in [*inner_encodings, outer_encoding]:
        data = ENCODERS[encoding](data)
    key_spans = [
        span for span in spans(f"é before {data.decode()} after") if span[0] == "access"
    ]
    assert key_spans and all(
        9 <= start < end <= 9 + len(data) for _, start, end in key_spans
    )


@pytest.mark.parametrize(
    ("wrapped", "kind", "encodings"),
    [
        (FAKE_AWS_KEY.replace("A", "%2541"), "access", ["url", "url"]),
        (
            FAKE_AWS_KEY.replace("K", "\\u004b").replace("P", "&#80;"),
            "access",
            ["unicode"],
        ),
        (
            FAKE_AWS_KEY.replace(
                "K", "\N{FULLWIDTH LATIN CAPITAL LETTER K}\N{ZERO WIDTH SPACE}"
            ),
            "access",
            ["unicode"],
        ),
        (
            "path/"
            + base64.urlsafe_b64encode(FAKE_AWS_KEY.encode()).decode().rstrip("="),
            "access",
            ["base64"],
        ),
        (
            base64.encodebytes(b"." * 50 + FAKE_AWS_KEY.encode()).decode().strip(),
            "access",
            ["base64"],
        ),
        (
            base64.b64encode(gzip.compress(FAKE_AWS_KEY.encode(), mtime=0)).decode(),
            "access",
            ["base64", "gzip"],
        ),
    ],
)
def test_spans_use_original_text_offsets(wrapped, kind, encodings):
    assert find_secrets(f"é %C3%A9 &#33; {wrapped} %21") == [
        (kind, 15, 15 + len(wrapped), encodings)
    ]


@pytest.mark.parametrize(("escape", "encoding"), [(quote, "url"), (quote_plus, "form")])
def test_detects_value_when_only_assignment_syntax_is_escaped(escape, encoding):
    text = escape("token = 'madeupmadeup'")
    [(kind, start, end, encodings)] = find_secrets(text)
    assert (kind, text[start:end], encodings) == ("assign", "madeupmadeup", [encoding])


def test_decoding_stops_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        layers, "_decompress", lambda kind, data, start, limit: (data, len(data))
    )
    text = base64.b64encode(gzip.compress(b"", mtime=0)).decode()
    assert [layer.encoding for layer, _ in layers.decode_layers(text, 10**9)] == [
        "",
        "base64",
    ]


@pytest.mark.parametrize("name", ["gzip", "bzip2", "xz", "zstd"])
def test_decompression_bomb_is_reported_and_not_expanded(name):
    payload = base64.b64encode(ENCODERS[name]("é".encode() * 3_000_000)).decode()
    assert spans(f"a {payload}", budget=1000) == [("unopened", 2, 2 + len(payload))]


def test_detects_secret_in_truncated_stream():
    assert [
        kind
        for kind, *_ in spans(
            base64.b64encode(gzip.compress(FAKE_AWS_KEY.encode())[:-8]).decode()
        )
    ] == ["access"]


def test_scans_edge_case_rows_and_redacts_only_secrets(spark):
    encoded_key = base64.b64encode(FAKE_AWS_KEY.encode()).decode()
    docs_df = documents(
        spark, [*make_edge_case_rows(), (60, f"secret={'0' * 16} and é {encoded_key}.")]
    )
    scanned_rows = scan_secrets(docs_df).collect()
    assert [row.doc_id for row in scanned_rows if row.secrets] == [60] and len(
        scanned_rows
    ) == len(make_edge_case_rows()) + 1
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [*make_edge_case_rows(), (60, "secret=[SECRET] and é [SECRET].")]
    assert_same_rows(redacted_df.select("doc_id", "text").collect(), expected)
    assert (
        scan_secrets(docs_df.limit(0)).collect()
        == redact_secrets(docs_df.limit(0)).collect()
        == []
    )


def test_secret_findings_query_counts_plaintext_secrets_and_lists_all_findings(
    spark, tmp_path
):
    rows = [(1, None), (2, f"%41{FAKE_AWS_KEY[1:]} secret={'0' * 16}")]
    create_df(spark, "doc_id long, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plaintext_findings = "assign:25:48,hex:32:48"
    assert by(secret_findings(spark, str(tmp_path)), "doc_id") == {
        1: (1, 0, 0, 0, sha256(b"").hexdigest(), ""),
        2: (
            2,
            1,
            0,
            1,
            sha256(plaintext_findings.encode()).hexdigest(),
            f"access:0:24,{plaintext_findings}",
        ),
    }


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 API_Key" : "madeupmadeup"', [("assign", 2, 26)]),
        ("password = madeupmadeu", []),
        (f"my_token={FAKE_AWS_KEY}", [("assign", 3, 31), ("access", 9, 31)]),
        ("é token%3Dmadeupmadeup", [("assign", 2, 22)]),
    ],
)
def test_whole_match_includes_key_name_but_validates_only_value(text, expected):
    assert spans(text, whole_matches=True) == expected
