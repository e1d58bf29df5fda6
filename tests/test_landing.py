"""Landed-line operators against a plain-Python reading of the same lines."""

import json

import pytest

from postlens.operators import landing
from postlens.sources import read_tweet_json
from tests.conftest import sf_dir

# Hand-made lines covering every kind of line (made up for the test).
SAMPLE_LINES = [
    '{"id": 1, "lang": "en", "user": {"id": 5, "verified": true, "followers_count": 10},'
    ' "entities": {"hashtags": [{"text": "Spark"}, {"text": null}], "user_mentions": []}}',
    '{"id": 2, "user": {"id": 6, "verified": "yes", "followers_count": 3}, "lang": "es"}',
    '{"id": 3, "user": {"id": 6, "verified": false, "followers_count": "1.2K"}}',
    '{"id": 4, "entities": {"hashtags": ["flat", "strings"], "user_mentions": [{"name": " Ann "}]}}',
    '{"id": "5", "user": {"id": 7}}',
    '{"id": 6, "user": "bob", "place": {"country": "Espa\\u00f1a"}}',
    '{"id": 7, "place": "nowhere"}',
    '{"delete": {"status": {"id": 1, "user_id": 5}, "timestamp_ms": "1615000000000"}}',
    '{"limit": {"track": 12, "timestamp_ms": "1615000000000"}}',
    '{"id": 8, "text": "cut sh',
    'plain text, not JSON',
    '[1, 2]',
    '',
    '   ',
    '{"id": 9, "user": {"id": null, "verified": null, "followers_count": null}, "x": 1.5, "y": [], "z": null}',
    '{"id": 10, "x": 2, "y": [1e3], "w": {"a": 1}}',
    '{"id": 11, "w": "flat"}',
    '{"id": 12} trailing',
    '{"id": 13, "v": 1}{"id": 14}',
    "{'id': 15, 'u': 1}",
    '{"id": 16, "t": 2.0, "s": {"r": NaN}',
    '{"id": 17, "t": 2.0, "q": 3}',
    '{"id": 18},"x":2',
    '{"id": 3},"object":{"id": 19}',
    '{"delete": {"status": {"id": 1}}},"x":{}',
    '{"id": 20},"line_end":1} {"x":2',
    '{"id": 21, "user": {"id": 8, "followers_count": 3.0}}',
]

_SPEC = {
    ("id",): int,
    ("user",): dict,
    ("place",): dict,
    ("user", "id"): int,
    ("user", "followers_count"): float,
    ("user", "verified"): bool,
}


def _is(v, kind):
    if kind is int:
        return isinstance(v, int) and not isinstance(v, bool)
    if kind is float:
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    return isinstance(v, kind)


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def expected_line(line_id, value):
    """(row of ingest_rows, reason or None) for one non-blank line."""
    try:
        doc = json.loads(value)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (line_id, None, None, None, None, None, None, None, None, None, None, True), "malformed"
    bad = False
    typed = {}
    for path, kind in _SPEC.items():
        v = _get(doc, *path)
        parent = _get(doc, *path[:-1]) if len(path) > 1 else doc
        if len(path) > 1 and parent is not None and not isinstance(parent, dict):
            v = None
        if v is not None and not _is(v, kind):
            bad = True
            v = None
        typed[path] = v
    lists = {}
    for name, field in (("hashtags", "text"), ("user_mentions", "name")):
        v = _get(doc, "entities", name)
        if v is not None and not (isinstance(v, list) and all(isinstance(x, dict) for x in v)):
            bad, v = True, None
        lists[name] = None if v is None else [x.get(field) for x in v]
    user = typed[("user",)] or {}
    place = typed[("place",)] or {}
    row = (
        line_id, typed[("id",)], doc.get("created_at"), doc.get("lang"), place.get("country"),
        typed[("user", "id")], typed[("user", "verified")], typed[("user", "followers_count")],
        user.get("created_at"), lists["hashtags"], lists["user_mentions"], bad,
    )
    return row, ("mistyped" if bad else None)


def _infer(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        elem = None
        for x in v:
            elem = _merge(elem, _infer(x))
        return ("arr", elem)
    return ("obj", {k: _infer(x) for k, x in v.items()})


def _merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "arr":
        return ("arr", _merge(a[1], b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "obj":
        keys = set(a[1]) | set(b[1])
        return ("obj", {k: _merge(a[1].get(k), b[1].get(k)) for k in keys})
    return "string"


def _leaves(t, path):
    if isinstance(t, tuple) and t[0] == "obj" and t[1]:
        for k, sub in t[1].items():
            yield from _leaves(sub, f"{path}.{k}" if path else k)
    elif isinstance(t, tuple) and t[0] == "arr":
        yield from _leaves(t[1], f"{path}[]")
    else:
        yield path, "string" if t is None or isinstance(t, tuple) else t


def expected_schema(values):
    merged = None
    for v in values:
        try:
            doc = json.loads(v)
        except ValueError:
            continue
        if isinstance(doc, dict):
            merged = _merge(merged, _infer(doc))
    return sorted(_leaves(merged, "")) if merged else []


def sample_lines(spark):
    rows = [(i, "landing/sample.jsonl", i + 1, v) for i, v in enumerate(SAMPLE_LINES)]
    return spark.createDataFrame(rows, "line_id BIGINT, source_file STRING, line_no INT, value STRING")


def line_sets(spark):
    yield "sample", sample_lines(spark)
    for sf in ("sf0.01", "odd"):
        yield sf, read_tweet_json(spark, sf_dir(sf))


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(list(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=lambda r: r[0])


def test_ingest_rows_and_quarantine(spark):
    for name, lines in line_sets(spark):
        data = lines.collect()
        want_rows, want_bad = [], []
        for r in data:
            if not r.value.strip():
                continue
            row, reason = expected_line(r.line_id, r.value)
            want_rows.append(row)
            if reason:
                want_bad.append((r.line_id, r.source_file, r.line_no, reason, r.value))
        assert _rows(landing.ingest_rows(lines)) == sorted(want_rows, key=lambda r: r[0]), name
        assert _rows(landing.corrupt_lines(lines)) == sorted(want_bad, key=lambda r: r[0]), name
        assert landing.record_count(lines).first()[0] == len(want_rows), name


def test_sample_kinds(spark):
    bad = {r.line_id: r.reason for r in landing.corrupt_lines(sample_lines(spark)).collect()}
    assert bad == {1: "mistyped", 2: "mistyped", 3: "mistyped", 4: "mistyped", 5: "mistyped",
                   6: "mistyped", 9: "malformed", 10: "malformed", 11: "malformed",
                   17: "malformed", 18: "malformed", 19: "malformed", 20: "malformed",
                   22: "malformed", 23: "malformed", 24: "malformed", 25: "malformed"}
    rows = {r.line_id: r for r in landing.ingest_rows(sample_lines(spark)).collect()}
    assert 12 not in rows and 13 not in rows
    assert rows[0].hashtags == ["Spark", None] and not rows[0].is_corrupt
    assert rows[2].followers_count is None and rows[2].user_id == 6 and rows[2].verified is False
    assert rows[5].country == "España" and rows[5].user_id is None
    assert rows[7].tweet_id is None and not rows[7].is_corrupt


@pytest.mark.parametrize("which", ["sample", "sf0.01", "odd"])
def test_discover_schema(spark, which):
    lines = dict(line_sets(spark))[which]
    want = expected_schema([r.value for r in lines.collect()])
    got = sorted(tuple(r) for r in landing.discover_schema(spark, lines).collect())
    assert got == want


def test_discover_schema_from_files(spark, tmp_path):
    (tmp_path / "collector-1.jsonl").write_text("\n".join(SAMPLE_LINES[:8]) + "\n", encoding="utf-8")
    (tmp_path / "collector-2.jsonl").write_text("\n".join(SAMPLE_LINES[8:]) + "\n", encoding="utf-8")
    got = sorted(tuple(r) for r in landing.discover_file_schema(spark, str(tmp_path)).collect())
    assert got == expected_schema(SAMPLE_LINES)
