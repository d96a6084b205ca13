import random

import numpy as np
import tiktoken

from llm.corpus import prose
from graph_overlap.llm import bpe
from graph_overlap.llm.packing import best_fit_decreasing, pack_documents
from graph_overlap.llm.queries import ranks_file


def reference():
    own = bpe.tokenizer(ranks_file())
    return own, tiktoken.Encoding("reference", pat_str=bpe.SPLIT, mergeable_ranks=own._ranks, special_tokens={})


def test_tokens_equal_those_of_a_single_pass():
    own, one_pass = reference()
    r = random.Random(5)
    texts = [prose(i, 50) for i in range(50)] + [prose(3, 30_000)]
    texts += ["".join(r.choice("abeint") for _ in range(r.randint(65, 700))) for _ in range(500)]
    texts += [r.choice([" ", "-", "a", "é", "中", "  x", "\n"]) * r.randint(60, 900) + r.choice(["", "x", " y"]) for _ in range(500)]
    for text in texts:
        ids = own.encode(text).tolist()
        assert ids == one_pass.encode_ordinary(text)
        assert own.decode(ids).decode() == text


def test_documents_come_back_from_their_tokens(odd_docs, no_docs):
    back = bpe.decode_documents(bpe.encode_documents(odd_docs, ranks_file()), ranks_file()).collect()
    assert back == bpe.encode_and_decode(odd_docs, ranks_file()).collect()
    texts = sorted((r.text or "").encode() for r in odd_docs.collect())
    assert sorted(bytes(r.decoded) for r in back) == texts
    assert bpe.encode_documents(no_docs, ranks_file()).isEmpty()


def test_bins_are_those_of_plain_best_fit():
    r = random.Random(3)
    for _ in range(200):
        capacity = r.choice([1, 2, 7, 16, 100])
        sizes = np.array([r.randint(1, capacity) for _ in range(r.randint(0, 80))], np.int64)
        bins = best_fit_decreasing(sizes, capacity)
        assert sorted(sum(bins, [])) == list(range(len(sizes)))
        assert all(sizes[items].sum() <= capacity for items in bins)
        rooms = []
        for size in sorted(sizes.tolist(), reverse=True):
            fits = [room for room in rooms if room >= size]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - size)
        assert len(rooms) == len(bins)


def test_packed_rows_hold_every_token_once(odd_docs, no_docs):
    own, _ = reference()
    found = {}
    for row in pack_documents(odd_docs, ranks_file(), capacity=128).collect():
        assert len(row.input_ids) == len(row.position_ids) == 128
        for k, (doc, offset) in enumerate(zip(row.doc_ids, row.doc_offsets)):
            begin, end = row.segment_ends[k : k + 2]
            assert row.position_ids[begin:end] == list(range(end - begin))
            found.setdefault(doc, []).append((offset, row.input_ids[begin:end]))
    for doc in odd_docs.dropDuplicates(["doc_id"]).collect():
        parts = sorted(found[doc.doc_id])
        copies = 2 if doc.doc_id == 3 else 1
        tokens = [t for _, part in parts[::copies] for t in part]
        assert tokens == [*own.encode(doc.text or "").tolist(), 50256]
    assert pack_documents(no_docs, ranks_file()).isEmpty()
