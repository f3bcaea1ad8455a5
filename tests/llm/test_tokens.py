import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from planprep.llm.encoding import TextEncoder, tokenizer_file
from planprep.llm.packing import pack, packed_sequences, step_groups
from planprep.llm.token_files import Boundaries, encoded_documents, read_token_files, write_token_files


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_by_word_encoding_equals_whole_texts(ids_of):
    rng = random.Random(3)
    parts = [*" \n\t ab'1é　 !s.,|_$²", " <|endoftext|>", "<|endoftext|>", "'s", "  ", " the", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(5000)]
    encoder = TextEncoder(tokenizer_file(), max_words=2000)
    for text, ids in zip(texts, encoder.encode(texts, batch_chars=500)):
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(text)[:-1], text


def test_a_word_is_encoded_once_whatever_marks_follow(ids_of, monkeypatch):
    encoder, seen = TextEncoder(tokenizer_file()), []
    whole = encoder.known.whole
    monkeypatch.setattr(encoder.known, "whole", lambda text: seen.append(text) or whole(text))
    text = "So größer, größer. größer!?\nUnd größer größer,\nUnd, don't größer"
    ids, = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == ids_of(text)[:-1]
    assert seen == ["So", " don't"]


def test_added_tokens_of_letters_or_marks_are_found_within_words(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.add_tokens(["###", "Turn"])
    tokenizer.save(f"{tmp_path}/more.json")
    text = "a word### inTurn Turn, end"
    ids, = TextEncoder(f"{tmp_path}/more.json").encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text).ids


@pytest.mark.parametrize("steps", [[1], [1] * 700, [5, 1, 100_000, 3], list(range(1, 3000))])
def test_boundaries_round_trip(steps):
    values = np.cumsum(steps)
    coded = Boundaries(len(values), *Boundaries.encode(values))
    assert coded.all().tolist() == values.tolist()
    assert [coded.select(i) for i in range(0, len(values), 7)] == values[::7].tolist()


def test_token_files_give_every_document_its_place(odd_docs, odd_texts, ids_of):
    found = sorted(map(tuple, encoded_documents(odd_docs, tokenizer_file()).collect()), key=lambda r: r[1])
    start, expected = 0, []
    for doc, text in sorted(odd_texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = ids_of(text)
        expected.append((doc, start, len(ids), crc(ids)))
        start += len(ids)
    assert found == expected


def test_places_continue_over_parts_and_segments(spark, tmp_path, ids_of):
    docs = spark.range(300).selectExpr("299 - id AS doc_id", "repeat('word ', CAST(id % 11 AS INT)) AS text")
    write_token_files(docs.repartition(5), f"{tmp_path}/ids", tokenizer_file(), segment_ids=50)
    found = read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    sizes = [len(ids_of("word " * ((299 - i) % 11))) for i in range(300)]
    assert [(r.start, r.n_tokens) for r in found] == list(zip([0, *np.cumsum(sizes)[:-1].tolist()], sizes))
    assert spark.read.parquet(f"{tmp_path}/ids").count() > 20


def test_packing_places_every_token_once(odd_docs, odd_texts, ids_of):
    texts = dict(odd_texts)
    rows = packed_sequences(odd_docs, tokenizer_file(), context=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = ids_of(texts[row.doc_id])
        assert row.doc_tokens == len(ids)
        assert row.ids_crc32 == crc(ids[row.start:row.start + row.length])
        documents[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length, row.sequence_length))
    assert documents.keys() == texts.keys()
    for doc, pieces in documents.items():
        assert [a for a, _ in sorted(pieces)] == [0, *np.cumsum([n for _, n in sorted(pieces)])[:-1].tolist()]
        assert sum(n for _, n in pieces) == len(ids_of(texts[doc]))
    for pieces in sequences.values():
        size = sum(n for _, n, _ in pieces)
        assert size == pieces[0][2] <= 256 and size.bit_count() == 1
        assert [a for a, *_ in sorted(pieces)] == [0, *np.cumsum([n for _, n, _ in sorted(pieces)])[:-1].tolist()]


def test_documents_go_to_the_tier_of_their_length():
    rng = random.Random(4)
    pieces = [(min(5000, int(rng.expovariate(1 / 300)) + 1), i, 0) for i in range(4000)]
    windows, left = pack(pieces, 1024, last=False)
    for window in windows:
        size = sum(length for length, *_ in window)
        assert size in (64, 128, 256, 512, 1024) and (size == 64 or max(window)[0] > size // 2)
    assert {sum(p[0] for p in w) for w in windows} >= {256, 512, 1024}
    gaps = [p[0] for w in windows if sum(p[0] for p in w) == 1024 for p in w if p[0] <= 512]
    assert gaps  # shorter tiers fill long windows
    assert sum(p[0] for w in windows for p in w) + sum(p[0] for p in left) == sum(p[0] for p in pieces)
    assert sum(p[0] for p in left) < 1024


def test_steps_have_one_length_and_equal_work():
    rng = random.Random(5)
    windows, _ = pack([(rng.randrange(1, 1500), i, 0) for i in range(9000)], 1024, last=False)
    steps = defaultdict(list)
    for window, step in zip(windows, step_groups(windows, 16 * 1024)):
        steps[step].append((sum(p[0] for p in window), sum(p[0] ** 2 for p in window)))
    tiers = defaultdict(list)
    for step in steps.values():
        (size,) = {s for s, _ in step}
        assert len(step) * size <= 16 * 1024
        tiers[size].append((len(step), sum(work for _, work in step) / len(step)))
    for size, found in tiers.items():
        assert max(n for n, _ in found) - min(n for n, _ in found) <= 1
        if len(found) > 1 and size > 256:
            assert max(w for _, w in found) < 1.1 * min(w for _, w in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encoded_documents(docs, tokenizer_file()).count() == 0
    assert packed_sequences(docs, tokenizer_file()).count() == 0
