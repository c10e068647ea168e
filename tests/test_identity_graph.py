"""Identity stitching against a brute-force union-find."""

import re

from adlens import tables
from adlens.operators.identity_graph import ID_KINDS, identity_graph, stitched_devices
from tests.conftest import tables_dir
from tests.fixtures import log_rows


def _brute(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    per_row = []
    for r in rows:
        nodes = []
        for k in ID_KINDS:
            v = r.get(k)
            if not v or re.fullmatch(r"[0:\-]+", v) or (k == "mac" and v == "02:00:00:00:00:00"):
                continue
            nodes.append(f"{k}:{v}")
        for x in nodes:
            parent.setdefault(x, x)
        for x in nodes[1:]:
            a, b = find(nodes[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
        per_row.append((r.get("appid"), nodes))
    comp = {x: find(x) for x in parent}
    label = {}
    for x, c in comp.items():
        label[c] = min(label.get(c, x), x)
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    graph = {(x.split(":", 1)[0], x.split(":", 1)[1], label[comp[x]], size[comp[x]]) for x in comp}
    apps = {}
    for app, nodes in per_row:
        if nodes:
            d = apps.setdefault(app, [set(), 0])
            d[0].add(comp[nodes[0]])
            d[1] += 1
    return graph, {(a, len(v[0]), v[1]) for a, v in apps.items()}


# Device identifiers below are made up for the test.
ROWS = [
    # a chain a-b-c-d over four rows, to be stitched into one device
    {"appid": "x", "imei": "111", "androidid": "a1"},
    {"appid": "x", "androidid": "a1", "mac": "m1"},
    {"appid": "y", "mac": "m1", "idfa": "I1"},
    {"appid": "y", "idfa": "I1", "openudid": "o1"},
    # placeholders never link devices
    {"appid": "z", "imei": "000000000000000", "androidid": "a9"},
    {"appid": "z", "imei": "000000000000000", "androidid": "a8"},
    {"appid": "z", "mac": "02:00:00:00:00:00", "idfa": "I9"},
    {"appid": "z", "mac": "00:00:00:00:00:00", "openudid": "-"},
    # one identifier alone, a repeated row and a row without any identifier
    {"appid": None, "imei": "222"},
    {"appid": None, "imei": "222"},
    {"appid": "w"},
]


def test_identity_graph_small(spark):
    graph, apps = _brute(ROWS)
    got = {tuple(r) for r in identity_graph(log_rows(spark, ROWS)).collect()}
    assert got == graph
    assert ("imei", "111", "androidid:a1", 5) in got
    got_apps = {tuple(r) for r in stitched_devices(log_rows(spark, ROWS)).collect()}
    assert got_apps == apps


def test_identity_graph_on_table(spark):
    log = tables.ad_log(spark, tables_dir("odd"))
    rows = [r.asDict() for r in log.select("appid", *ID_KINDS).collect()]
    graph, apps = _brute(rows)
    assert {tuple(r) for r in identity_graph(log).collect()} == graph
    assert {tuple(r) for r in stitched_devices(log).collect()} == apps


def test_long_chain_and_hub_converge(spark):
    # a made-up chain of 1,500 identifiers linked pairwise across rows, in shuffled order,
    # and a made-up hub identifier shared by 300 otherwise separate devices
    import random
    rng = random.Random(7)
    chain = [{"appid": "c", "imei": f"i{i:05d}", "androidid": f"a{i:05d}"} for i in range(750)]
    chain += [{"appid": "c", "androidid": f"a{i:05d}", "imei": f"i{i + 1:05d}"} for i in range(749)]
    hub = [{"appid": "h", "mac": "hub", "idfa": f"d{i}"} for i in range(300)]
    rows = chain + hub
    rng.shuffle(rows)
    graph, apps = _brute(rows)
    got = {tuple(r) for r in identity_graph(log_rows(spark, rows)).collect()}
    assert got == graph
    sizes = {r[3] for r in got}
    assert sizes == {1500, 301}
    assert {tuple(r) for r in stitched_devices(log_rows(spark, rows)).collect()} == apps
