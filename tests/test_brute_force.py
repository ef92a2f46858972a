"""Jobs without reference SQL, checked against plain-Python versions over the tables."""

from __future__ import annotations

import csv
import io
import json
import math
import os
from collections import Counter, defaultdict

import pytest

from tests import brute
from tidemark.catalog import JOBS

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    return path


def _merge(base, cutoff=None):
    best = {}
    for c in brute.change_rows(brute.envelopes(base)):
        pk = c["row"].get("id")
        if c["is_ddl"] is not False or c["es"] is None or pk is None:
            continue
        if cutoff is not None and c["es"] > cutoff:
            continue
        key = (c["database"], c["table"], pk)
        order = tuple((x is not None, x or 0) for x in (c["es"], c["ts"], c["id"], c["pos"], c["kafka_offset"]))
        if key not in best or order > best[key][0]:
            best[key] = (order, c)
    return {k: (c["es"], c["type"], c["row"]) for k, (_, c) in best.items() if c["type"] != "DELETE"}


@pytest.mark.parametrize("name,cutoff", [("cdc_merge_latest", None), ("replica_as_of", 1791417600000)])
def test_merge_jobs(spark, base, name, cutoff):
    got = {(r.database, r.table, r.pk): (r.es, r.type, dict(r.row)) for r in JOBS[name](spark, base).collect()}
    assert got == _merge(base, cutoff)


def _ordered(base):
    recs = [e for e in brute.envelopes(base) if e["is_ddl"] is False and e["database"] == "parking"
            and e["table"] == "order_info" and e["es"] is not None]
    recs.sort(key=lambda e: (e["kafka_ts"], e["topic"], e["kafka_partition"], e["kafka_offset"]))
    best, out = None, []
    for e in recs:
        wm = None if best is None else best - 10_000
        start = e["es"] - e["es"] % 5000
        end = start + 5000
        cls = "on_time" if wm is None or wm < end - 1 else "refire" if wm < end - 1 + 5000 else "late"
        out.append((e, wm, start, cls))
        best = e["es"] if best is None else max(best, e["es"])
    return out


def test_archive_lines_quoted_round_trip(spark, base):
    quoted = JOBS["archive_lines_quoted"](spark, base).collect()
    plain = JOBS["binlog_archive"](spark, base).collect()
    assert len(quoted) == len(plain)
    for r in quoted:
        fields = next(csv.reader(io.StringIO(r.line, newline="")))
        assert len(fields) == 9
        assert r.line.count(",") >= 8


def test_json_array_records(spark, base):
    want = []
    for r in brute.table(base, "app_messages"):
        obj = brute.json_object(r["value"])
        tags = obj.get("tags") if obj else None
        if not isinstance(tags, list) or not tags or not all(t is None or isinstance(t, dict) for t in tags):
            continue
        for idx, t in enumerate(tags):
            t = t or {}
            want.append((r["kafka_offset"], idx, brute.scalar_text(t.get("name")), brute.scalar_text(t.get("code"))))
    got = JOBS["json_array_records"](spark, base).collect()
    assert sorted((r.kafka_offset, r.idx, r.name, r.code) for r in got) == sorted(want)
    for r in got:
        parsed = json.loads(r.tags_json)
        assert {k: str(v) for k, v in (parsed[r.idx] or {}).items()} == \
            {k: v for k, v in (("name", r.name), ("code", r.code)) if v is not None}


def test_capture_lag_ranks_within_one_percent(spark, base):
    groups = defaultdict(lambda: ([], []))
    for e in brute.envelopes(base):
        if e["es"] is None or e["ts"] is None or e["ts"] >= 10 ** 13:
            continue
        log, topic = groups[(e["database"], e["table"])]
        log.append(e["ts"] - e["es"])
        topic.append(int(e["kafka_ts"].timestamp() * 1000) - e["es"])
    got = {(r.database, r.table): r for r in JOBS["capture_lag_quantiles"](spark, base).collect()}
    assert set(got) == set(groups)
    for key, (log, topic) in groups.items():
        r = got[key]
        assert r.n == len(log)
        for values, q, v in [(log, 0.5, r.log_p50), (log, 0.99, r.log_p99), (topic, 0.5, r.topic_p50),
                             (topic, 0.9, r.topic_p90), (topic, 0.99, r.topic_p99)]:
            s = sorted(values)
            ranks = [i for i, x in enumerate(s) if x == v]
            target = q * len(s)
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * len(s) + 1


def _behaviour(base):
    seen, out = set(), []
    for r in brute.table(base, "behavior_log"):
        key = (r["kafka_partition"], r["kafka_offset"])
        if key in seen:
            continue
        seen.add(key)
        obj = brute.json_object(r["value"])
        ts = brute.scalar_text(obj.get("ts")) if obj else None
        import re
        from datetime import datetime
        dt = None
        for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
                             (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
            if ts and re.fullmatch(pattern, ts):
                try:
                    dt = datetime.strptime(ts, fmt).strftime("%Y-%m-%d %H:00")
                except ValueError:
                    dt = None
        if dt:
            out.append((dt, brute.scalar_text(obj.get("user_id"))))
    return out


def test_approximate_traffic_jobs(spark, base):
    events = _behaviour(base)
    users = defaultdict(set)
    for dt, user in events:
        if user is not None:
            users[dt].add(user)
    for r in JOBS["hourly_uv_approx"](spark, base).collect():
        exact = len(users[r.dt])
        assert abs(r.uv_approx - exact) <= 0.05 * exact
    counts = Counter(u for _, u in events if u is not None)
    total = sum(counts.values())
    got = {r.user_id: r for r in JOBS["heavy_users_approx"](spark, base).collect()}
    for user, n in counts.items():
        if n >= 0.01 * total:
            assert user in got and abs(got[user].est_records - n) <= 0.01 * n
        if n < 0.005 * total:
            assert user not in got
    assert all(math.isclose(r.share, r.est_records / total) for r in got.values())


def _decode(content):
    for bom, cs in ((b"\xff\xfe", "UTF-16LE"), (b"\xfe\xff", "UTF-16BE"), (b"\xef\xbb\xbf", "UTF-8")):
        if content.startswith(bom):
            return cs, True, content[len(bom):].decode(cs.lower().replace("utf-", "utf_"))
    try:
        return "UTF-8", False, content.decode("utf-8")
    except UnicodeDecodeError:
        return "GBK", False, content.decode("gbk")


def _normalize(text):
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    return text if text == "" or text.endswith("\n") else text + "\n"


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def corpus_base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    return path


def test_corpus_jobs(spark, corpus_base):
    base = corpus_base
    from tidemark.plans.corpus import LITERAL_REWRITES, PLACEHOLDER_VALUES, REGEX_REWRITES
    import re
    files = brute.table(base, "source_files")
    charsets = {r.path: r for r in JOBS["corpus_charsets"](spark, base).collect()}
    repaired = {r.path: (r.charset, r.text) for r in JOBS["corpus_charset_repair"](spark, base).collect()}
    rewritten = {r.path: r.text for r in JOBS["corpus_batch_rewrite"](spark, base).collect()}
    tokens = {r.path: (list(r.tokens), r.n_tokens) for r in JOBS["corpus_placeholders"](spark, base).collect()}
    filled = {r.path: (r.text, r.unresolved) for r in JOBS["placeholder_fill"](spark, base).collect()}
    assert set(charsets) == {f["path"] for f in files}
    for f in files:
        cs, bom, text = _decode(f["content"])
        crlf = text.count("\r\n")
        lf, cr = text.count("\n") - crlf, text.count("\r") - crlf
        kinds = [k for k, n in (("crlf", crlf), ("lf", lf), ("cr", cr)) if n]
        style = "none" if not kinds else "mixed" if len(kinds) > 1 else kinds[0]
        r = charsets[f["path"]]
        assert (r.charset, r.bom, r.style, r.final_newline, r.bytes) == \
            (cs, bom, style, text.endswith(("\n", "\r")), f["length"])
        norm = _normalize(text)
        if cs != "UTF-8":
            assert repaired[f["path"]] == (cs, norm)
        else:
            assert f["path"] not in repaired
        out = norm
        for old, new in LITERAL_REWRITES:
            out = out.replace(old, new)
        for pattern, new in REGEX_REWRITES:
            out = re.sub(pattern, lambda m, new=new: new, out)
        assert rewritten[f["path"]] == out
        toks = re.findall(r"\{[^}]*\}", norm)
        assert tokens[f["path"]] == (toks, len(toks))
        fill = re.sub(r"\$\{([^}]*)\}", lambda m: PLACEHOLDER_VALUES.get(m.group(1), m.group(0)), norm)
        assert filled[f["path"]] == (fill, len(re.findall(r"\$\{[^}]*\}", fill)))


def _parse_wkt(wkt):
    import re
    if wkt is None:
        return None
    s = re.sub(r"\s+", " ", wkt).strip().upper()
    m = re.fullmatch(r"(POINT|LINESTRING|POLYGON) ?\((.*)\)", s)
    if not m:
        return None
    kind, body = m.group(1), m.group(2).strip()
    num = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
    pt = rf"{num} {num}"
    lst = rf"\( ?{pt}(?: ?, ?{pt})* ?\)"

    def points(text):
        return [tuple(float(v) for v in p.strip().split(" ")) for p in text.split(",")]
    if kind == "POINT":
        return ("point", [points(body)]) if re.fullmatch(rf" ?{pt} ?", body) else None
    if kind == "LINESTRING":
        ok = re.fullmatch(rf"{pt}(?: ?, ?{pt})*", body)
        ring = points(body) if ok else None
        return ("linestring", [ring]) if ring and len(ring) >= 2 else None
    if not re.fullmatch(rf"{lst}(?: ?, ?{lst})*", body):
        return None
    rings = [points(r) for r in re.findall(r"\(([^()]*)\)", body)]
    if all(len(r) >= 4 and r[0] == r[-1] for r in rings):
        return ("polygon", rings)
    return None


def _segments_meet(p1, p2, q1, q2):
    def orient(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def on(a, b, c):
        return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])
    d1, d2, d3, d4 = orient(q1, q2, p1), orient(q1, q2, p2), orient(p1, p2, q1), orient(p1, p2, q2)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return True
    return ((d1 == 0 and on(q1, q2, p1)) or (d2 == 0 and on(q1, q2, p2)) or (d3 == 0 and on(p1, p2, q1))
            or (d4 == 0 and on(p1, p2, q2)))


def test_geometry_and_route_intersections(spark, base):
    from tests.test_spatial import _contains
    feats = brute.table(base, "geo_features")
    parsed = {f["feature_id"]: (f["layer"], _parse_wkt(f["wkt"])) for f in feats}
    got = {r.feature_id: r for r in JOBS["geometry_table"](spark, base).collect()}
    for fid, (_, g) in parsed.items():
        r = got[fid]
        assert r.valid == (g is not None)
        if g:
            assert r.kind == g[0] and [[(p.x, p.y) for p in ring] for ring in r.rings] == g[1]
    zones = {f: g[1] for f, (layer, g) in parsed.items() if layer == "zone" and g and g[0] == "polygon"}
    routes = {f: g[1][0] for f, (layer, g) in parsed.items() if layer == "route" and g and g[0] == "linestring"}
    want = set()
    for z, rings in zones.items():
        for rid, line in routes.items():
            meets = any(_segments_meet(line[j], line[j + 1], ring[i], ring[i + 1])
                        for ring in rings for i in range(len(ring) - 1) for j in range(len(line) - 1))
            if meets or _contains(rings, *line[0]):
                want.add((z, rid))
    got_pairs = {(r.zone_id, r.route_id) for r in JOBS["zone_intersects_routes"](spark, base).collect()}
    assert got_pairs == want


def test_occupancy_and_clusters_follow_their_pairs(spark, base):
    pairs = JOBS["zone_contains_positions"](spark, base).collect()
    pos = {r["pos_id"]: r for r in brute.table(base, "vehicle_positions")}
    want = defaultdict(lambda: [0, set()])
    for p in pairs:
        r = pos[p.pos_id]
        key = (p.feature_id, r["ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None))
        want[key][0] += 1
        want[key][1].add(r["plate_num"])
    got = {(r.feature_id, r.hour): (r.positions, r.vehicles) for r in JOBS["zone_occupancy_hourly"](spark, base).collect()}
    assert got == {k: (n, len(v)) for k, (n, v) in want.items()}
    edges = [(r.zone_a, r.zone_b) for r in JOBS["zone_overlaps_zones"](spark, base).collect()]
    clusters = {r.feature_id: (r.cluster_id, r.cluster_size) for r in JOBS["zone_overlap_clusters"](spark, base).collect()}
    parent = {z: z for z in clusters}

    def find(z):
        while parent[z] != z:
            parent[z] = parent[parent[z]]
            z = parent[z]
        return z
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for z in clusters:
        members[find(z)].append(z)
    assert clusters == {z: (min(m), len(m)) for m in members.values() for z in m}


def test_envelopes_and_change_rows(spark, base):
    envs = brute.envelopes(base)
    want = {(e["topic"], e["kafka_partition"], e["kafka_offset"]):
            (e["id"], e["database"], e["table"], e["es"], e["ts"], e["type"], e["is_ddl"],
             None if e["data"] is None else len(e["data"]), e["data"]) for e in envs}
    got = {(r.topic, r.kafka_partition, r.kafka_offset):
           (r.id, r.database, r.table, r.es, r.ts, r.type, r.is_ddl, r.n_rows,
            None if r.data is None else [None if m is None else dict(m) for m in r.data])
           for r in JOBS["cdc_envelopes"](spark, base).collect()}
    assert got == want
    distinct = {(r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in brute.table(base, "binlog_raw")}
    rejected = {(r.topic, r.kafka_partition, r.kafka_offset) for r in JOBS["cdc_rejects"](spark, base).collect()}
    assert rejected | set(got) == distinct and not rejected & set(got)
    want_rows = sorted(((c["topic"], c["kafka_partition"], c["kafka_offset"], c["pos"]), tuple(sorted(c["row"].items(),
                        key=repr))) for c in brute.change_rows(envs))
    got_rows = sorted(((r.topic, r.kafka_partition, r.kafka_offset, r.pos), tuple(sorted(r.row.items(), key=repr)))
                      for r in JOBS["change_rows"](spark, base).collect())
    assert got_rows == want_rows


def test_replica_cells(spark, base):
    want = []
    for c in brute.change_rows(brute.envelopes(base)):
        if c["is_ddl"] is not False or c["database"] != "member" or c["table"] != "user_info" or c["es"] is None:
            continue
        row = c["row"]
        key = "_".join(row.get(k) if row.get(k) is not None else "null" for k in ("id", "name", "sex"))
        for q in ("name", "sex"):
            want.append((key, "cf", q, row.get(q), c["es"], c["ts"], c["id"], c["pos"], c["type"]))
    got = [tuple(r) for r in JOBS["binlog_replica_cells"](spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_quoted_archive_fields(spark, base):
    rules = brute.table(base, "sync_rules")
    versions = sorted({r["snapshot_at"] for r in rules})
    keys = {(r["snapshot_at"], r["isddl"], r["db_name"], r["table_name"]) for r in rules}
    want = []
    for c in brute.change_rows(brute.envelopes(base)):
        past = [v for v in versions if v <= c["kafka_ts"]]
        flag = None if c["is_ddl"] is None else ("true" if c["is_ddl"] else "false")
        if not past or (past[-1], flag, c["database"], c["table"]) not in keys:
            continue
        fields = [c["id"], c["database"], c["table"], c["es"], c["ts"], c["type"],
                  c["row"].get("id"), c["row"].get("name"), c["row"].get("addr")]
        want.append(tuple("" if f is None else str(f) for f in fields))
    got = [tuple(next(csv.reader(io.StringIO(r.line, newline=""))))
           for r in JOBS["archive_lines_quoted"](spark, base).collect()]
    assert sorted(got) == sorted(want)
