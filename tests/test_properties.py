"""Properties: operators agree with brute force and do not depend on tuning."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from relaywatch.operators.asof import asof_latest
from relaywatch.operators.profiles import parse_sections
from relaywatch.operators.sweep import count_open_at
from relaywatch.plans import credentials
from relaywatch.sources.tables import load_unique

# Unicode White_Space.
WS = "\t\n\x0b\x0c\r\x85\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000 "


def brute_force_parse(text):
    """Brute-force statement of the parsing rules, line by line."""
    if not text:
        return set()
    sections, order, current = {}, [], None
    pre = {}
    pieces = text.split("\n")
    for raw in pieces:
        line = raw[:-1] if raw.endswith("\r") else raw
        if line[:1] == "[":
            name = line.rstrip(WS)[1:]
            if name.endswith("]"):
                name = name[:-1]
            sections[name] = {}
            current = name
        elif "=" in line:
            k, v = line.split("=", 1)
            strip = WS
            target = pre if current is None else sections[current]
            target[k.strip(strip)] = v.strip(strip)
    rows = {(None, k, v) for k, v in pre.items()}
    for name, entries in sections.items():
        if entries:
            rows |= {(name, k, v) for k, v in entries.items()}
        else:
            rows.add((name, None, None))
    return rows


line = st.one_of(
    st.builds(lambda n, t: f"[{n}]{t}", st.sampled_from(["a", "b", "Prod", "\u0434\u0435\u0432", ""]), st.sampled_from(["", " ", "\t", "\u3000"])),
    st.builds(lambda k, s1, s2, v: f"{s1}{k}{s2}={s2}{v}{s1}", st.sampled_from(["token", "Token", "account", "# x", ""]),
              st.sampled_from(["", " ", "\t", "\u00a0"]), st.sampled_from(["", " "]), st.sampled_from(["v", "b==", "", "x y"])),
    st.sampled_from(["", "   ", "# comment", " [indented]", "no equals", "\u3000"]),
)
document = st.builds(
    lambda ls, ending, final: ending.join(ls) + (ending if final else ""),
    st.lists(line, max_size=8),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(document, min_size=1, max_size=6))
def test_parser_matches_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {}
    for r in parse_sections(docs).collect():
        got.setdefault(r.doc_id, set()).add((r.section, r.key, r.value))
    for i, text in enumerate(texts):
        assert got.get(i, set()) == brute_force_parse(text), repr(text)


def test_asof_independent_of_bucket_size(spark, sf_dir):
    reqs = load_unique(spark, sf_dir, "session_requests").select("request_id", "owner_id", "requested_at")
    docs = load_unique(spark, sf_dir, "credential_docs").select(
        "owner_id", "doc_id", "modified_at"
    ).withColumnRenamed("modified_at", "doc_modified_at")
    results = []
    for seconds in (600, 86_400, 90 * 86_400):
        out = asof_latest(reqs, docs, "owner_id", "requested_at", "doc_modified_at", "doc_id",
                          ["doc_id", "doc_modified_at"], bucket_seconds=seconds)
        results.append(sorted(out.select("request_id", "doc_id", "doc_modified_at").collect()))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == reqs.count()


def test_asof_ties_and_equal_times(spark):
    t = dt.datetime(2026, 3, 5, 12)
    left = spark.createDataFrame([(1, 7, t), (2, 7, t - dt.timedelta(days=3)), (3, 8, t), (4, None, t)],
                                 "rid bigint, k bigint, at timestamp")
    right = spark.createDataFrame([(7, 10, t), (7, 11, t), (7, 9, t - dt.timedelta(days=1)), (8, 12, t + dt.timedelta(seconds=1))],
                                  "k bigint, did bigint, mt timestamp")
    got = {r.rid: r.did for r in asof_latest(left, right, "k", "at", "mt", "did", ["did"], bucket_seconds=3600).collect()}
    assert got == {1: 11, 2: None, 3: None, 4: None}


def test_sweep_independent_of_bucket_size(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 2)
    # Made-up intervals and probes for three keys.
    intervals, probes = [], []
    for i in range(300):
        k = rnd.randrange(3)
        s = base + dt.timedelta(minutes=rnd.randrange(5000))
        e = None if rnd.random() < 0.2 else s + dt.timedelta(minutes=rnd.randrange(600))
        intervals.append((k, s, e))
    for i in range(400):
        probes.append((i, rnd.randrange(4), base + dt.timedelta(minutes=rnd.randrange(5600))))
    idf = spark.createDataFrame(intervals, "k bigint, s timestamp, e timestamp")
    pdf = spark.createDataFrame(probes, "pid bigint, k bigint, t timestamp")
    want = {pid: sum(1 for kk, s, e in intervals if kk == k and s <= t and (e is None or e > t)) for pid, k, t in probes}
    for seconds in (60, 3600, 86_400 * 30):
        got = dict(count_open_at(idf, pdf, "k", "s", "e", "t", "pid", bucket_seconds=seconds).collect())
        assert got == want


def test_resolution_independent_of_partitions(spark, sf_dir):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = sorted(credentials.resolve_settings(spark, sf_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(credentials.resolve_settings(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
