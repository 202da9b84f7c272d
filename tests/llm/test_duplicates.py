import hashlib
import random

from capsight.llm import exact_dedup, near_dedup, passages
from capsight.llm.components import components
from capsight.llm.frames import without

from .conftest import words


def test_exact_duplicates_keep_one_row_of_each_text(corpus):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (None, "b"), (6, "x" * 300_000)]
    got = exact_dedup.exact_duplicates(corpus(rows), rows_per_slice=2).collect()
    assert len(got) == len(rows)
    by_text = {}
    for r in got:
        by_text.setdefault(r.text_sha256, []).append(r)
    for text, keep in (("a", 2), ("b", 3), ("", 5)):
        group = by_text[hashlib.sha256(text.encode()).hexdigest()]
        assert {r.keep_id for r in group} == {keep}
        assert {r.group_size for r in group} == {len(group)}
        assert [r.doc_id for r in group if r.kept] == [keep]
    left = exact_dedup.drop_duplicates(corpus(rows))
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 5, 6]
    assert left.columns == corpus(rows).columns
    assert exact_dedup.exact_duplicates(corpus([])).count() == 0


def test_index_deletes_and_grows():
    index = exact_dedup.CuckooSlice(2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, d in enumerate(digests):
        index.insert(d, (i, 0), 1)
    assert index.buckets * exact_dedup.BUCKET_SLOTS >= 3000
    assert all(index.find(d) is not None for d in digests)
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.find(d) is None for d in digests] == [i % 2 == 0 for i in range(3000)]


def test_index_table_takes_changes(spark, corpus):
    first = exact_dedup.text_digests(corpus([(1, "a"), (2, "b")]))
    index = exact_dedup.update_index(None, first, slices=3)
    later = exact_dedup.text_digests(corpus([(7, "a"), (8, "c")]))
    index = exact_dedup.update_index(index, later, exact_dedup.text_digests(corpus([(0, "b")])), slices=3)
    assert sorted((r.keep_id, r.copies) for r in index.collect()) == [(7, 2), (8, 1)]


def _groups(rows):
    """Compare all pairs."""
    sets, root = [], {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
        root[i] = i
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in sets}


def test_near_duplicates_equal_all_pairs(corpus):
    random.seed(3)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE two"), (905, "one two three")]
    for group in range(6):
        base = words(group, 120).split()
        for k in range(8):  # edited copies, some just below the threshold
            text = base.copy()
            for _ in range(k // 2):
                text[random.randrange(120)] = f"edit{random.random()}"
            rows.append((group * 10 + k, " ".join(text)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(corpus(rows)).collect()}
    expected = _groups(rows)
    assert got == expected
    kept = near_dedup.near_duplicates(corpus(rows)).where("kept").count()
    assert kept == len({c for _, c in expected.values()})
    assert near_dedup.near_duplicates(corpus([])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100: 90}


def test_repeated_passages(corpus):
    shared, other = words(1, 60), words(2, 60)
    edited = other.split()
    edited[30] = "changed"
    rows = [(1, f"{words(3, 50)} {shared}"), (2, f"{shared} {words(4, 90)}"), (3, f"{words(5, 20)} {other}"),
            (4, " ".join(edited)), (5, words(6, 200)), (6, None), (None, shared), (7, "short")]
    got = {r.doc_id: r for r in passages.repeated_passages(corpus(rows)).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert {i: (r.start, r.until, r.partner) for i, r in got.items()} == {
        1: (50, 110, 2), 2: (0, 60, 1), 3: (20, 80, 4), 4: (0, 60, 3)}
    assert passages.repeated_passages(corpus([])).count() == 0


def test_passages_of_common_phrases(corpus):
    # Each phrase of the shared passage also occurs alone in several earlier documents.
    shared = words(1, 50).split()
    earlier = [(i, f"{words(1000 + i, 20)} {' '.join(shared[i % 46:i % 46 + 5])} {words(2000 + i, 20)}")
               for i in range(46 * 8)]
    text = " ".join(shared)
    rows = [*earlier, (600, f"{words(3, 40)} {text} {words(4, 40)}"), (601, f"{text} {words(5, 40)}")]
    got = {r.doc_id: r for r in passages.repeated_passages(corpus(rows)).collect()}
    assert set(got) == {600, 601}
    for doc_id, at in ((600, 40), (601, 0)):
        assert (got[doc_id].start, got[doc_id].until) == (at, at + 50)


def test_short_common_runs_are_no_passages(corpus):
    # Runs of 35 and of 49 words stay under the limit of 50.
    rows = [(n + side, f"{words(n + side, 60)} {words(n, n)} {words(n + side + 500, 60)}")
            for n in (35, 49) for side in (1000, 2000)]
    assert passages.repeated_passages(corpus(rows)).count() == 0


def _common_runs(rows, least):
    """Compare all pairs of documents word by word."""
    texts = {i: t.split() for i, t in rows}
    covered = {i: set() for i in texts}
    for i, x in texts.items():
        for j, y in texts.items():
            places = {}
            for b, word in enumerate(y if i != j else []):
                places.setdefault(word, []).append(b)
            for a, word in enumerate(x):
                for b in places.get(word, ()):
                    n = 0
                    while a + n < len(x) and b + n < len(y) and x[a + n] == y[b + n]:
                        n += 1
                    if n >= least:
                        covered[i].update(range(a, a + n))
    return {i: c for i, c in covered.items() if c}


def test_exact_passages_equal_all_pairs(corpus):
    random.seed(5)
    shared = [words(7000 + k, random.choice([40, 50, 51, 70, 130])) for k in range(12)]
    rows = []
    for i in range(60):
        parts = [words(i * 10 + k, random.randrange(20, 90)) for k in range(3)]
        rows.append((i, f"{parts[0]} {random.choice(shared)} {parts[1]} {random.choice(shared)} {parts[2]}"))
    rows += [(99, rows[7][1]), (100, f"{words(1, 12)} " * 20), (101, f"{words(2, 30)} {words(1, 12)} {words(3, 30)}"),
             (102, f"{words(1, 12)} " * 9 + words(4, 20))]
    got = {}
    for r in passages.repeated_passages(corpus(rows)).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start, r.until))
    assert got == _common_runs(rows, 50)


def test_edited_passages_of_common_phrases(corpus):
    # Phrases of each passage also stand in other documents, and a tenth of its words is edited.
    random.seed(6)
    rows, expected = [], {}
    for k in range(40):
        passage = words(8000 + k, 88).split()
        for n in range(12):
            at = random.randrange(80)
            rows.append((k * 20 + n, f"{words(k * 20 + n, 30)} {' '.join(passage[at:at + 8])} {words(9000 + k, 5)}"))
        edited = passage.copy()
        for at in random.sample(range(5, 83), 6):
            edited[at] = f"edit{k}x{at}"
        rows += [(1000 + k, f"{words(2000 + k, 40)} {' '.join(passage)}"), (2000 + k, " ".join(edited))]
        expected |= {1000 + k: (40, 128), 2000 + k: (0, 88)}
    got = passages.repeated_passages(corpus(rows)).collect()
    assert all(expected[r.doc_id][0] <= r.start and r.until <= expected[r.doc_id][1] for r in got)
    assert len({r.doc_id for r in got}) >= 0.9 * len(expected)
    assert sum(r.until - r.start for r in got) >= 0.9 * 88 * len(expected)


def test_chains_follow_the_order_on_both_sides():
    matches = [(0, 100), (10, 110), (20, 120), (12, 5), (200, 300)]
    assert sorted(passages.chains(matches)) == [
        [(0, 100), (10, 110), (20, 120)], [(12, 5)], [(200, 300)]]


def test_without_matches_null_ids(corpus, spark):
    docs = corpus([(None, "a"), (1, "a"), (1, "b")])
    gone = spark.sql("select cast(null as bigint) doc_id, xxhash64('a') text_key")
    assert sorted(r.text for r in without(docs, gone).collect()) == ["a", "b"]
