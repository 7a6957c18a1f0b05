"""Operators that look at one text at a time, against plain versions and the public libraries."""

import os
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changeflow.llm import language_model, pieces, pii, quality, token_files, toxicity

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "a", "a b c d a b c d", "x\ny\nx\n\n", "Überall ist es schön.\tJa! " * 3, "word " * 30_000]

library = SentencePieceProcessor(model_file=MODEL)
encoder, decoder = pieces.PieceEncoder(MODEL), pieces.PieceDecoder(MODEL)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=" ▁abcdethn\n\t.é0159ñ世𝄞<>x", max_size=60))
def test_pieces_equal_the_library(text):
    ids = np.frombuffer(encoder.packed(text), np.int32).tolist()
    assert ids == library.encode(text)
    assert decoder.decode([*ids, 2]) == library.decode([*ids, 2])


def test_piece_columns_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS)], "k int, text string, decoded string")
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, MODEL), MODEL).orderBy("k").collect()
    assert [r.ids for r in rows] == [library.encode(t or "", add_eos=True) for t in ODD_TEXTS]
    assert [r.decoded for r in rows] == [t or "" for t in ODD_TEXTS]
    assert pieces.encode_pieces(docs.limit(0), MODEL).count() == 0


PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_identifiers(text):
    for kind, pattern in PLAIN_PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and pii.luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            yield (*m.span(), kind)


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="01245  .-+@ab()", max_size=50))
def test_plain_identifiers_equal_the_patterns(text):
    assert sorted(pii.identifiers(text)) == sorted(plain_identifiers(text))


@pytest.mark.parametrize(
    ("text", "hidden", "kind"),
    [  # addresses and numbers made up for the test
        ("write to jo [at] mail (dot) example [dot] org now", "jo [at] mail (dot) example [dot] org", "email"),
        ("write to jo.k at mail dot example dot org", "jo.k at mail dot example dot org", "email"),
        ("ask ѕam@exаmple.com today", "ѕam@exаmple.com", "email"),
        ("pay ４１１１ 1111 1111 1111 soon", "４１１１ 1111 1111 1111", "card"),
        ("host one two seven dot zero dot zero dot one", "one two seven dot zero dot zero dot one", "ip"),
        ("we met at noon and sat on a dot", None, None),
        ("write to jane@example dot com now", "jane@example dot com", "email"),
        ("write to jane [at] example dot com now", "jane [at] example dot com", "email"),
        ("write to jane at mail.example dot com now", "jane at mail.example dot com", "email"),
        ("mail jane dot doe at example dot com", "jane dot doe at example dot com", "email"),
        ("an jo ät beispiel punkt de bitte", "jo ät beispiel punkt de", "email"),
        ("jean arobase exemple point fr merci", "jean arobase exemple point fr", "email"),
        ("a juan arroba ejemplo punto es hoy", "juan arroba ejemplo punto es", "email"),
        ("call +49 151 two three 456789 now", "+49 151 two three 456789", "phone"),
        ("call plus 49 151 23456789 now", "plus 49 151 23456789", "phone"),
        ("ruf plus vier neun eins fünf eins zwei drei vier fünf sechs an", "plus vier neun eins fünf eins zwei drei vier fünf sechs", "phone"),
        ("we looked at one point in time and at this point it ended", None, None),
        ("look at example.com today", None, None),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, hidden, kind):
    plain, more = pii.find_pii(text)
    assert plain == []
    assert [(text[a:b], k) for a, b, k in more] == ([(hidden, kind)] if hidden else [])


def test_disguised_parts_beside_plain_identifiers_are_found():
    text = "mail jane dot doe@example.com or call +49 151 23456789 one day"  # made up for the test
    plain, more = pii.find_pii(text)
    assert [text[a:b] for a, b, _ in plain] == ["doe@example.com", "+49 151 23456789"]
    assert [text[a:b] for a, b, _ in more] == ["jane dot doe@example.com"]


def test_long_runs_of_zeros_and_many_identifiers():
    zeros = "0" * 5000
    assert pii.find_pii(f"{zeros}1.2.{zeros}.4")[0] == [(0, 10006, "ip")]
    # made-up addresses, plain and disguised in turn, some of them overlapping numbers
    parts = [f"a{i}@b.org 10.0.0.{i % 300} c{i} at d dot org 4111 1111 1111 1111" for i in range(60)]
    text = " ".join(parts)
    plain, more = pii.find_pii(text)
    order = lambda s: (s[0], pii.KINDS.index(s[2]), s[1])
    expected = []
    for span in sorted(pii.disguised(text), key=order):
        over = [p for p in plain if p[0] < span[1] and span[0] < p[1]]
        beyond = text[span[0] : over[0][0]] + text[max(p[1] for p in over) : span[1]] if over else ""
        if not over or len(beyond.split()) > 1:
            expected.append(span)
    assert more == expected and len(more) >= 60


def test_masking_keeps_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, "a b@c.de f", 3), (2, None, 4), (3, "", 5)], "k int, text string, pii int")  # made-up address
    assert [tuple(r) for r in pii.mask_pii(docs).orderBy("k").collect()] == [(1, "a <EMAIL> f", 3), (2, None, 4), (3, "", 5)]
    assert [len(r.pii) for r in pii.add_pii_spans(docs).orderBy("k").collect()] == [1, 0, 0]


def measured(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_rule_order(spark):
    texts = [*ODD_TEXTS, "the cat sat. the cat sat. the cat ran # < %", "A B A B A B A"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "k int, text string, n_words string")
    frame = quality.add_measures(docs)
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    assert [tuple(r) for r in frame.orderBy("k").select(*names).collect()] == [measured(t or "") for t in texts]
    rules = {"short": "n_words < 3", "never": "false"}
    verdicts = [[r.b is None for r in frame.withColumn("b", quality.first_broken(rules, order)).orderBy("k").collect()] for order in (["short", "never"], ["never", "short"])]
    assert verdicts[0] == verdicts[1] == [measured(t or "")[0] >= 3 for t in texts]
    assert sorted(quality.ordered_rules(frame, rules)) == ["never", "short"]


byte_level = token_files.Tokenizer.from_file(BYTE_LEVEL)
remembering = token_files.WordEncoder(byte_level, "<u2")


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\r.,!&'<|>abstlé12日\u0301\xa0\u3000", max_size=40), max_size=4))
def test_remembered_words_give_the_ids_of_whole_texts(texts):
    found = [np.frombuffer(ids, "<u2").tolist() for ids in remembering.encode(texts)]
    assert found == [byte_level.encode(t, add_special_tokens=False).ids for t in texts]


def test_the_next_task_of_a_worker_knows_the_words_of_the_last():
    encoder = token_files.encoder_of(BYTE_LEVEL, "<u2")
    encoder.encode(["some words here"])
    assert " words" in token_files.encoder_of(BYTE_LEVEL, "<u2").known


def test_token_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    token_files.store_tokens(docs, BYTE_LEVEL, 2, str(tmp_path / "files"))
    tokenizer = token_files.Tokenizer.from_file(BYTE_LEVEL)
    expected, start = {}, 0
    for i in range(len(ODD_TEXTS) - 1, -1, -1):
        ids = [*tokenizer.encode(ODD_TEXTS[i] or "", add_special_tokens=False).ids, 2]
        expected[9 - i] = (start, ids)
        start += len(ids)
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).collect()
    assert {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows} == expected


def test_blocks_decode_from_checkpoints_and_detect_damage():
    ids = (np.random.default_rng(3).zipf(1.4, 300_000) % 900).astype(np.uint32)
    table = token_files.FrequencyTable(*np.unique(ids, return_counts=True))
    block = token_files.write_block(table, [ids[:10], ids[10:]])
    assert [x.tolist() for x in token_files.read_block(table, block)] == [ids[:10].tolist(), ids[10:].tolist()]
    step = token_files.CHECKPOINT_STEPS * token_files.HEADER.unpack_from(block)[2]
    assert token_files.read_part(table, block, 1).tolist() == ids[step : 2 * step].tolist()
    damaged = bytearray(block)
    damaged[-5] ^= 1
    with pytest.raises(ValueError):
        token_files.read_block(table, bytes(damaged))


def test_toxicity_knows_misspelled_words():
    rng = np.random.default_rng(5)
    plain = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}ord" for i in range(200)]
    text = lambda bad: " ".join([*rng.choice(plain, 40), *(["horribleword"] if bad else [])])  # word made up for the test
    model = toxicity.train_network([text(i % 2) for i in range(200)], [i % 2 for i in range(200)])
    score = model.scorer()
    held_out = [(score(text(0)), score(text(1)), score(text(0) + " horriblewurd")) for _ in range(20)]
    assert all(clean < 0.5 < toxic and clean < misspelled for clean, toxic, misspelled in held_out)
    assert 0 <= score("") <= 1


def test_pseudo_likelihood_prefers_word_order(spark):
    texts = ["the cat sees the dog and the dog sees the cat ."] * 300 + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, text string")
    vocabulary = language_model.learn_vocabulary(docs)
    network = language_model.train_network(docs, vocabulary)
    probes = spark.createDataFrame([(0, texts[0]), (1, "the the the the dog dog cat cat sees sees and ."), (2, None)], "k int, text string")
    good, bad, empty = language_model.add_pseudo_likelihood(probes, vocabulary, network).orderBy("k").collect()
    assert good.per_token > bad.per_token
    assert (empty.n_tokens, empty.log_likelihood, empty.per_token) == (0, 0.0, None)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(alphabet=" \n\t.,'abAΣσİß12日\u0301\xa0", max_size=30), max_size=6), st.integers(1, 40))
def test_places_of_words_equal_a_search_of_each_text(texts, size):
    found = []
    for portion in language_model.in_portions(pa.array(texts, pa.string()), size):
        words, index, places = language_model.words_of(portion)
        found += [[words[i].as_py() for i in index[a:b]] for a, b in pairwise(places)]
    assert found == [re.findall(r"\w+|[^\w\s]", (t or "").lower()) for t in texts]


def test_repeated_words_are_searched_once(monkeypatch):
    searched = []
    search = language_model.WORDS_AND_SPACES
    monkeypatch.setattr(language_model, "WORDS_AND_SPACES", lambda text: searched.append(len(text)) or search(text))
    words, index, places = language_model.words_of(pa.array(["cat dog, " * 1000, "dog, cat"]))
    assert places.tolist() == [0, 3000, 3003] and sum(searched) < 20


def test_neighbours_stop_at_the_ends_of_texts():
    places = np.array([0, 0, 1, 4, 4, 6])
    around = language_model.neighbours(np.arange(1, 7), places)
    assert around.tolist() == [[0, 0, 0, 2, 0, 0], [0, 0, 2, 3, 0, 5], [0, 3, 4, 0, 6, 0], [0, 4, 0, 0, 0, 0]]


def test_rare_words_are_scored_by_their_own_frequency(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 3)
    common = " ".join(f"word{i}" for i in range(30))
    texts = [common] * 5 + ["nation nation nation qzxtion"]  # the last word is made up for the test
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    vocabulary = language_model.learn_vocabulary(docs)
    assert len(vocabulary.ids) == 12  # the root of 154 words
    network = language_model.train_network(docs, vocabulary)
    probes = spark.createDataFrame([(0, "word1 nation word2"), (0, "word1 qzxtion word2"), (0, "word1 neverseention word2")], "k int, text string")
    known, junk, unseen = (r.log_likelihood for r in language_model.add_pseudo_likelihood(probes, vocabulary, network).orderBy(F.length("text"), "text").collect())
    assert np.isclose(known - junk, np.log(3)) and np.isclose(junk, unseen)


def test_words_of_one_class_are_told_apart_by_their_neighbours():
    classes = np.array([0, 0, 1, 1])
    first = np.searchsorted(classes, np.arange(language_model.CLASSES + 1))
    vocabulary = language_model.Vocabulary({}, classes, np.log(np.full(4, 0.5)), np.arange(4), first, np.zeros(4), None)
    network = language_model.Network(vocabulary)
    words = np.tile([0, 1], 50)
    around = np.tile(words + 2, (4, 1))  # word 0 stands among words 2, word 1 among words 3
    for _ in range(200):
        network.learn(around, words, 1.0)
    assert (network.score(around, words) > network.score(around, 1 - words) + 1).all()
