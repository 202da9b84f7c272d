import os
import zlib
from pathlib import Path

import numpy as np

from capsight.llm import packing, sharding
from capsight.llm.tokens import encoder

from .conftest import words

RANKS = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_every_token_is_packed_once(corpus):
    ranks, rows = RANKS.read_bytes(), [(i, words(i, i * 3)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, words(5, 4000)), (3, words(3, 9))]
    got = packing.pack(corpus(rows), ranks).collect()
    texts, encode = {}, encoder(ranks)
    for i, text in rows:
        texts.setdefault(i, encode(text or "") + bytes(4))
    pieces, sequences = {}, {}
    for r in got:
        assert r.ids_crc32 == zlib.crc32(texts[r.doc_id][4 * r.start:4 * (r.start + r.length)])
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in texts.items():
        times = 2 if i == 3 else 1
        assert sum(n for _, n in pieces[i]) == times * len(ids) // 4
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.SEQUENCE
    assert packing.pack(corpus([]), ranks).count() == 0


def test_patterns_hold_every_piece_tightly():
    sizes = np.arange(1, 65)
    counts = 50_000 // sizes
    patterns = packing.packing_patterns(sizes, counts, 64)
    assert (sum(p * n for p, n in patterns) == counts).all()
    assert all(p @ sizes <= 64 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.02 * (sizes @ counts / 64) + 2


def test_shards_are_even_and_copies_stay_together(corpus):
    rows = [(i, words(i, 20)) for i in range(400)] + [(1000 + i, "copy " * 30) for i in range(300)] + [(5, None)]
    rows += [(2000 + i, f"pair {i // 2} " * 5) for i in range(60)]
    got = sharding.shard_documents(corpus(rows), shards=6, slots=512).collect()
    assert len(got) == len(rows)
    sizes, slots = {}, {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == set(range(6)) and max(sizes.values()) <= 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    pairs = {r.doc_id: r.shard for r in got if r.doc_id >= 2000}
    assert all(pairs[2000 + i] == pairs[2001 + i] for i in range(0, 60, 2))
    assert sharding.shard_documents(corpus([])).count() == 0


def test_rebalancing_moves_little(spark):
    slots = spark.createDataFrame([(i, 100 + i % 7) for i in range(200)], "virtual_slot int, bytes long")
    first = sharding.rebalance(slots, 4).cache()
    second = {r.virtual_slot: r for r in sharding.rebalance(slots, 5, first).collect()}
    old = {r.virtual_slot: r.shard for r in first.collect()}
    moved = [s for s, r in second.items() if r.shard != old[s]]
    assert len(second) == 200 and {r.version for r in second.values()} == {2}
    assert 30 <= len(moved) <= 60
