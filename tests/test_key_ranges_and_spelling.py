"""Key migration, even key ranges, related pages, stale links and spelling against plain Python."""

import random
from collections import Counter, defaultdict

from test_text_search import _anchors, terms
from webcells.operators import cells as C
from webcells.operators import crawl as W
from webcells.operators import graph as G
from webcells.operators.spelling import nearest_terms
from webcells.operators.users import migrate_keys
from webcells.plans import search_jobs
from webcells.sources.tables import CELLSTORE_SCHEMA, WEBTABLE_SCHEMA, search_log, webtable


def test_legacy_keys_become_text(spark):
    number = lambda n: n.to_bytes(4, "big")
    rows = [
        (number(7), 1, b"old"), (b"7", 1, b"text"), (number(7), 2, b"older key only"), (number(7), 2, b"older key only"),
        (number(0), 1, b"zero"), (b"1000", 1, b"four digits"), (b"\x80\0\0\1", 1, b"high"), (b"abc", 1, b"short"), (b"", 1, b"none"),
    ]
    cells = spark.createDataFrame([("crm", key, "info", "name", ts, value) for key, ts, value in rows], CELLSTORE_SCHEMA)
    once = migrate_keys(cells)
    found = sorted((bytes(r.row_key), r.ts, bytes(r.value)) for r in once.collect())
    assert found == sorted([
        (b"7", 1, b"text"), (b"7", 2, b"older key only"), (b"0", 1, b"zero"), (b"1000", 1, b"four digits"),
        (b"\x80\0\0\1", 1, b"high"), (b"abc", 1, b"short"), (b"", 1, b"none")])
    assert once.columns == cells.columns and not migrate_keys(once).exceptAll(once).count()


def test_key_ranges_are_even_and_whole(spark, tmp_path):
    draw = random.Random(5)
    sizes = {f"{draw.choice('aé漢z')}{i}": draw.randrange(1, 30) for i in range(300)} | {"hub": 2000}
    cells = [(key, "ol", str(i), 1, b"") for key, n in sizes.items() for i in range(n)] * 2
    for name, rows, n in (("full", cells, 16), ("one", cells[:1], 16), ("empty", [], 16), ("whole", cells, 1)):
        C.sliced_row_sizes(spark.createDataFrame(rows, WEBTABLE_SCHEMA)).write.parquet(f"{tmp_path}/{name}")
        found = sorted(C.even_key_ranges(spark.read.parquet(f"{tmp_path}/{name}"), n).collect())
        stored = Counter(row[0] for row in set(rows))
        assert [r.region for r in found] == list(range(len(found))) and len(found) <= n
        assert [r.start_key for r in found] == ([""] + [r.end_key for r in found[:-1]] if found else [])
        held = 0
        for r in found:
            inside = {k: c for k, c in stored.items() if r.start_key.encode() <= k.encode()
                      and (r.end_key is None or k.encode() < r.end_key.encode())}
            assert inside and (r.n_rows, r.n_cells) == (len(inside), sum(inside.values()))
            assert r.n_cells <= sum(stored.values()) / n + max(inside.values())
            held += r.n_rows
        assert held == len(stored)


def test_related_pages_equal_brute_force(spark):
    draw = random.Random(6)
    links = {(f"s{draw.randrange(40)}", draw.choice(["hub", f"t{draw.randrange(12)}", f"s{draw.randrange(40)}"])) for _ in range(400)}
    sources = defaultdict(set)
    for src, dst in links:
        sources[dst].add(src)
    want = []
    for url in sources:
        near = sorted((-len(sources[url] & s), len(s), other) for other, s in sources.items() if other != url and sources[url] & s)
        want += [(url, i + 1, other, -n) for i, (n, _, other) in enumerate(near[:3])]
    found = G.related_pages(spark.createDataFrame(sorted(links), "src string, dst string"), 3).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_stale_inlinks_of_split_pages(spark, odd):
    newest = C.newest_cells(webtable(spark, odd))
    whole = sorted(map(tuple, W.stale_inlinks(newest).collect()))
    assert whole and sorted(map(tuple, W.stale_inlinks(newest, most=3).collect())) == whole


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggested(unknown, known):
    """Nearest known term of each unknown one, by comparing all of them; null if none is near enough."""
    result = {}
    for term in unknown:
        allowed = 0 if len(term) < 3 else 1 if len(term) < 6 else 2
        near = [(edits(term, k), -n, k.encode()) for k, n in known.items() if abs(len(k) - len(term)) <= allowed]
        best = min((x for x in near if x[0] <= allowed), default=None)
        result[term] = (best[2].decode(), best[0]) if best else (None, None)
    return result


def test_nearest_spellings_equal_brute_force(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abé") for _ in range(draw.choice([1, 2, 3, 4, 5, 6, 7, 12, 14])))
    known = {word(): draw.randrange(3) for _ in range(250)}
    unknown = {word() for _ in range(250)} - known.keys()
    # Long words that differ at their ends, in the middle and by a shift.
    known |= {"internationalisation": 1, "x" * 500: 1}
    unknown |= {"nternationalisatio", "interntaionalisation", "xinternationalisation", "internationalisationab", "x" * 498 + "yy", "internationalis"}
    found = nearest_terms(spark.createDataFrame([(t,) for t in sorted(unknown)], "term string"),
                          spark.createDataFrame(sorted(known.items()), "term string, weight long")).collect()
    assert {r.term: (r.suggestion, r.edits) for r in found} == {t: s for t, s in suggested(unknown, known).items() if s[0]}


def test_corrections_of_logged_searches(spark, odd):
    urls = defaultdict(set)
    for url, title, _, anchor in _anchors(odd):
        for term in terms(title) + terms(anchor):
            urls[term].add(url)
    asked = Counter(t for row in search_log(spark, odd).collect() for t in set(terms(row.query_text)))
    unknown = {t: n for t, n in asked.items() if t not in urls}
    want = suggested(unknown, {t: len(u) for t, u in urls.items()})
    found = search_jobs.search_corrections(spark, odd).collect()
    assert unknown and {r.term: (r.n_searches, r.suggestion, r.edits) for r in found} == {t: (n, *want[t]) for t, n in unknown.items()}
