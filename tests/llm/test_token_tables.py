"""Token counts, token records and packing against the tokenizers' own results."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from rillet.llm import packing, records, token_counts
from rillet.llm.encoder import WordEncoder, tokenizer_file
from rillet.llm.packing import Limits

TEXTS = [None, "", " ", "A b", "a b", "A b", "été\n\nl'été 12", "<s>a</s> <|endoftext|>", "word " * 9000, "\x00 x", "😀"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(11 * i % 37, t) for i, t in enumerate(TEXTS + [f"text {i} " * i for i in range(26)])]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


@pytest.fixture(scope="module")
def ids(docs):
    tokenizer = WordEncoder(tokenizer_file("word_bpe_49k.json")).tokenizer
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}


def test_counts_and_cache(spark, docs, scratch):
    import sentencepiece

    model, cache = tokenizer_file("piece_bpe_32k.model"), f"{scratch}/cache"
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(
            docs.selectExpr("*", "'x' AS digest", "1 AS n_tokens"), model, cache).collect()}
        assert got == {r.doc_id: (len((r.text or "").encode()), len(own.encode(r.text or ""))) for r in docs.collect()}
        assert spark.read.parquet(cache).count() == docs.selectExpr("coalesce(text, '')").distinct().count()
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


def test_records_round_trip(docs, ids, scratch):
    folder = f"{scratch}/records"
    manifest = records.write_records(docs.selectExpr("*", "1 AS part"), tokenizer_file("word_bpe_49k.json"), folder, 1)
    start, expected = 0, []
    for doc_id in sorted(ids):
        expected.append((doc_id, start, np.array(ids[doc_id], "<u4").tobytes()))
        start += len(ids[doc_id])
    assert sorted(tuple(r) for r in records.read_records(manifest, folder).collect()) == expected
    file = manifest.first()
    index = np.fromfile(f"{folder}/{file.path}.index", records.ENTRY)
    with open(f"{folder}/{file.path}", "rb") as stream:
        for entry in index[::-1]:
            assert records.read_entry(stream, int(entry["offset"]), file.width).tolist() == ids[entry["doc_id"]]
    # Damage one byte on purpose: the checksum must notice.
    with open(f"{folder}/{file.path}", "r+b") as stream:
        stream.seek(int(index[-1]["offset"]) + 12)
        byte = stream.read(1)
        stream.seek(-1, os.SEEK_CUR)
        stream.write(bytes([byte[0] ^ 1]))
    with pytest.raises(Exception, match="damaged"):
        records.read_records(manifest, folder).collect()


def test_records_of_empty_table_and_missing_ids(spark, docs, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    assert records.read_records(records.write_records(docs.limit(0), path, f"{scratch}/a", 1), f"{scratch}/a").count() == 0
    odd = spark.createDataFrame([(None, "a"), (2, None), (2, "b")], "doc_id long, text string")
    got = records.read_records(records.write_records(odd, path, f"{scratch}/b", 1), f"{scratch}/b").collect()
    assert sorted((r.start, r.doc_id) for r in got)[0] == (0, None) and len(got) == 3


def plain_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums():
    rng = np.random.default_rng(1)
    parts = [b"123456789", b"", b"a", b"abc"] + [rng.bytes(n) for n in (4, 255, 256, 257, 1000, 2)]
    bounds = np.cumsum([0] + [len(p) for p in parts])
    got = records.crc32c(np.frombuffer(b"".join(parts), np.uint8), bounds)
    assert got[0] == 0xE3069283 and got.tolist() == [plain_crc32c(p) for p in parts]


@pytest.mark.parametrize("limits, prompt", [
    (Limits(), None), (Limits(64, 3, 64), None), (Limits(64, 5, 20), "prompt"), (Limits(16, 1, 16), None), (Limits(8, 8, 3), None)])
def test_packing_keeps_limits_and_every_token(docs, ids, limits, prompt):
    table = docs.selectExpr("*", "CASE WHEN doc_id % 3 > 0 THEN 'an asked question ' || doc_id END AS prompt")
    lead = {}
    if prompt:
        tokenizer = WordEncoder(tokenizer_file("word_bpe_49k.json")).tokenizer
        lead = {r.doc_id: tokenizer.encode(r.prompt or "", add_special_tokens=False).ids for r in table.collect()}
    rows = packing.pack(table, tokenizer_file("word_bpe_49k.json"), 1, limits, prompt).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length > 0 and zlib.crc32(r.ids) == r.ids_crc32
        pieces[r.doc_id].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length, max(0, r.start + r.length - max(r.start, len(lead.get(r.doc_id, []))))))
    for doc_id, own in ids.items():
        whole = lead.get(doc_id, []) + own
        assert sum((p[2] for p in sorted(pieces[doc_id])), []) == whole and {p[3] for p in pieces[doc_id]} == {len(whole)}
    for own in sequences.values():
        own.sort()
        size = [n for _, n, _ in own]
        assert [o for o, _, _ in own] == [sum(size[:k]) for k in range(len(size))]
        assert len(own) <= limits.segments and sum(l for _, _, l in own) <= limits.loss
        assert sum(size) == limits.tokens or sum(size) < limits.tokens and sum(size).bit_count() == 1
    assert packing.pack(docs.limit(0), tokenizer_file("word_bpe_49k.json"), 1).count() == 0
