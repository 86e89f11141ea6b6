"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import time

import numpy as np
import pytest

from marginlake.llm import language_id, mixing, personal_data, piece_lattice, weighted_minhash
from marginlake.llm.exact_dedup import exact_copies
from marginlake.llm.repeated_passages import repeated_passages
from marginlake.llm.token_counts import count_tokens
from marginlake.llm.url_rules import judge_urls
from marginlake.llm.vector_near_dedup import near_vectors
from marginlake.llm.weighted_minhash import near_copies

SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "su", "vel", "or", "ib", "qua"]
RANDOM = random.Random(5)


def prose(n: int) -> list[str]:
    return ["".join(RANDOM.choices(SYLLABLES, k=3)) for _ in range(n)]


BASE, PASSAGE = prose(300), prose(60)
NEAR = BASE[:150] + ["changed"] + BASE[151:]
# Made-up texts: copies, near copies, a shared passage, and odd rows (null, empty, one word, a very long text).
TEXTS = [" ".join(BASE), " ".join(BASE).upper(), " ".join(NEAR), " ".join(prose(80) + PASSAGE + prose(70)),
         ". ".join(prose(20) + PASSAGE), None, "", "word", "Word", "x" * 50_000, "na " * 20_000,
         "▁ é\x1ca  b\n<|endoftext|>!", " ".join(prose(200))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clashing", 1, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int, tokens string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, empty, keep, best):
    found = by_id(exact_copies(docs, keep))
    lower = [(t or "").lower() for t in TEXTS]
    for i, text in enumerate(lower):
        same = [j for j, other in enumerate(lower) if other == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (best(same), len(same), best(same) == i)
    assert exact_copies(empty, keep).count() == 0


def test_near_copies(docs, empty):
    found = by_id(near_copies(docs))
    assert [found[i].group_id for i in range(len(TEXTS))] == [0, 0, 0, 3, 4, 5, 6, 7, 7, 9, 10, 11, 12]
    assert [i for i in found if not found[i].kept] == [i for i in found if i in (1, 2, 8)]
    assert near_copies(empty).count() == 0


def test_large_near_copy_group_is_connected(spark):
    chain = [" ".join(BASE[i:i + 200]) for i in range(0, 60, 6)]  # neighbours are alike, the ends are not
    found = by_id(near_copies(spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")))
    assert {r.group_id for r in found.values()} == {0}


def test_large_group_of_variants_is_one_group(spark):
    chance = random.Random(4)
    texts = [" ".join(prose(199)) for _ in range(600)]
    for _ in range(300):  # made-up variants of one text, a third of all rows, with 2 words changed in each
        words = BASE[:199]
        for at in chance.sample(range(199), 2):
            words[at] = "".join(chance.choices(SYLLABLES, k=4))
        texts.append(" ".join(words))
    found = by_id(near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].group_id for i in range(900)] == [min(i, 600) for i in range(900)]


def test_rarest_shingles_lose_no_similar_pair(spark):
    chance = random.Random(8)
    texts = []
    for i in range(60):  # made-up variants of one text, some shorter, with 0 to 11 words changed
        words = BASE[:120 - chance.randrange(20)]
        for at in chance.sample(range(len(words)), i % 12):
            words[at] = chance.choice(["one", "two", "three"])
        texts.append((i, " ".join(words)))
    table = spark.createDataFrame(texts, "id long, text string")
    weights = weighted_minhash.shingle_weights(table, 5)
    pairs = spark.createDataFrame(list(itertools.combinations(range(60), 2)), "a long, b long")
    similar = {tuple(r) for r in weighted_minhash.similar_pairs(pairs, table, weights, 5, 0.8).collect()}
    rare = weighted_minhash.rarest_shingles(table, weights, 5, 0.8)
    alone = table.selectExpr("id", "id AS `group`")
    found = {tuple(r) for r in weighted_minhash.pairs_across_groups(alone, rare, 0.8).collect()}
    assert similar and similar <= found and len(found) < pairs.count()


def test_repeated_passages(docs, empty):
    found = by_id(repeated_passages(docs))
    passage = " ".join(PASSAGE)
    for i, other, text in ((3, 4, passage), (4, 3, ". ".join(PASSAGE))):
        (span,) = found[i].spans
        assert TEXTS[i][span.start:span.end] == text and found[i].shares_with == [other]
    assert found[0].repeats_whole and found[1].copy_of == 0 and found[0].shares_with == [2]
    assert all(not found[i].spans and not found[i].repeats_whole for i in (5, 6, 7, 8, 9, 11, 12))
    assert repeated_passages(empty).count() == 0


def test_passages_are_found_past_shorter_fragments(spark):
    texts = []
    for i in range(40):  # made-up texts: the first and last of each five share 57 words, those between fewer than 50
        passage = prose(57)
        parts = [passage, passage[:45], passage[12:], passage[5:50], passage]
        texts += [" ".join(prose(30) + part + prose(30)) for part in parts]
    found = by_id(repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        spans = [len(text[s.start:s.end].split()) for s in found[i].spans]
        assert spans == ([57] if i % 5 in (0, 4) else [])


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 64))
    vectors = [(centres[i % 30] + rng.standard_normal(64) * (0.1 + 0.2 * (i % 3 == 0))).tolist() for i in range(150)]
    vectors += [vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0, 2.0]]
    found = by_id(near_vectors(spark.createDataFrame(list(enumerate(vectors + odd)),
                                                     "vec_id long, embedding array<double>")), "vec_id")
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    assert links.sum() > 3 * len(x)
    assert [found[i].n_links for i in range(len(x))] == (links.sum(1) - 1).tolist()
    reach = np.linalg.matrix_power(links.astype(float), 1) > 0
    for _ in range(8):
        reach = reach.astype(float) @ reach > 0
    assert [found[i].component_id for i in range(len(x))] == reach.argmax(1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(x), len(found)))


def test_token_counts_match_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    found, library = by_id(count_tokens(docs, path, distinct_at_once=50)), Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes) == (expected, len((text or "").encode()))
    assert count_tokens(empty, path).count() == 0


def test_pieces_round_trip(docs, empty):
    pieces = piece_lattice.load_pieces(tokenizer("piece_bpe_32k.model"))
    encoded = piece_lattice.encode_pieces(docs, pieces, n=2).cache()
    decoded = by_id(piece_lattice.decode_pieces(encoded, pieces))
    assert [decoded[i].text for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
    assert all(r.score >= other.score for r in encoded.collect() for other in r.others)
    assert piece_lattice.encode_pieces(empty, pieces).count() == 0


def test_encoding_tells_whether_texts_come_back(docs):
    letters = {c: {"": (0.0, (256 + i,))} for i, c in enumerate("abcdefghijklmnopqrstuvwxyz ")}
    spelled = tuple(bytes([b]) for b in range(256))
    whole = piece_lattice.Pieces(letters, 0, -10.0, spelled + tuple(c.encode() for c in letters))
    faulty = piece_lattice.Pieces(letters, 0, -10.0, whole.output[:256 + 22] + (b"?",) + whole.output[256 + 23:])
    short = docs.where("doc_id IN (5, 6, 7, 11)")
    assert all(r.exact for r in piece_lattice.encode_pieces(short, whole, n=2, verify=True).collect())
    found = by_id(piece_lattice.encode_pieces(short, faulty, verify=True))
    assert [i for i in found if not found[i].exact] == [7]  # the only one with a "w"


def test_n_best_matches_all_segmentations():
    pieces = piece_lattice.load_pieces(tokenizer("piece_bpe_32k.model"))

    def all_of(word):
        if not word:
            yield 0.0
        for end in range(1, len(word) + 1):
            node = pieces.trie
            for character in word[:end]:
                node = node.get(character, {})
            if "" in node:
                yield from (node[""][0] + rest for rest in all_of(word[end:]))

    for word in (" there", "lowering", " a"):
        expected = sorted(all_of(word), reverse=True)[:4]
        assert [score for score, _ in piece_lattice.n_best(word, pieces, 4)] == expected
    losses = np.array([[0, 2, 5], [0, 1, np.inf], [0, 4, 4.5]])
    sums = sorted(sum(c) for c in itertools.product(*losses))[:5]
    assert [total for total, _ in piece_lattice.best_sums(losses, 5)] == sums


def test_languages_of_held_out_texts(spark, small_dir):
    documents = spark.read.parquet(small_dir + "/documents.parquet")
    learned, held = documents.where("doc_id % 2 = 0"), documents.where("doc_id % 2 = 1")
    samples = language_id.sample_languages(learned)
    found = language_id.identify_languages(held, samples).join(held, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * held.count()


def test_phrases_equal_a_plain_search_in_the_samples():
    samples = {"aa": "banana bandana and a cabana", "bb": "the cat that sat; the hat", "cc": "x"}
    model = language_id.build_model(samples)
    texts = ["a banana hat", "cabana cat bandana", "zzz", "x x", "The bandana that sat"]
    spelled = {name: bytes(language_id.encode(sample, model.codes)) for name, sample in samples.items()}

    def phrases(text: bytes, sample: bytes) -> int:
        n, start = 1, 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in sample:
                n += 1
                start = end - (text[end - 1:end] in sample)  # an unknown letter is a phrase of its own
        return n

    encoded = [language_id.encode(text, model.codes) for text in texts]
    assert language_id.phrase_counts(model, encoded).tolist() == [
        [phrases(bytes(text), spelled[name]) for name in model.languages] for text in encoded]


def test_a_language_model_grows_with_its_samples_only():
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
    model = language_id.build_model({f"l{i:03d}": " ".join(words[i:] + words[:i]) for i in range(40)})
    assert sum(x.nbytes for x in (model.place, model.owner, model.target)) < 40 * 40 * len(" ".join(words))


def test_languages_of_odd_texts(docs):
    found = by_id(language_id.identify_languages(docs, {"aa": "karami loten", "bb": "xyz zyx"}))
    assert [i for i in found if found[i].lang_pred == "und"] == [i for i in found if i in (5, 6)]
    assert {r.lang_pred for r in language_id.identify_languages(docs, {}).collect()} == {"und"}
    assert language_id.sample_languages(docs.where("false").withColumnRenamed("id", "lang")) == {}


def test_urls(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    cases = {"http://a.example.ORG/en/12?x": ("example.org/en/1", "block"), "https://example.org/en/2": ("org/", "allow"),
             "http://example.org": (None, "allow"), "http://x.com/de/#a": ("com/de/", "block"), "x.com/de/": (None, "allow"),
             None: (None, "allow"), "http://notexample.org/es/1": ("org/", "allow"), "://com/de": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = by_id(judge_urls(pages, rules), "page_id")
    assert [(found[i].rule, found[i].verdict) for i in range(len(cases))] == list(cases.values())
    assert (found[0].host, found[0].path, found[5].host) == ("a.example.org", "/en/12", "")


def test_personal_data_matches_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "card": r"[0-9]([\x20-]?[0-9])+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda s: re.sub(r"\D", "", s)
    valid = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
             "card": lambda s: 16 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s)),
             "phone": lambda s: 8 <= len(digits(s)) <= 15}
    # Made-up fragments of addresses and numbers, joined at random.
    parts = ["a.b@c.de", "@", "x@y", "1.2.3.4", "256.1.1.1.", "4111 1111-1111 1111", "4111111111111111", "+1 (017) 555-7713",
             " ", ".", "-", "+", "7", "é", "word"]
    for _ in range(3000):
        text = "".join(RANDOM.choices(parts, k=8))
        expected = [(k, *m.span()) for k in ("email", "ip", "card", "phone")
                    for m in re.finditer(plain[k], text) if valid[k](m[0])]
        assert [s[:3] for s in personal_data.find_spans(text) if s[0] in plain] == expected
    made_up_account = "account GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32"
    assert [s[0] for s in personal_data.find_spans(made_up_account)] == ["iban"]


def test_spans_of_a_text_full_of_numbers_take_linear_time():
    # Made-up numbers: a card, an account that an address holds, a local number and one inside a longer number.
    part = "4111 1111 1111 1111, GB82WEST12345698765432@x.de, phone 030 123 4567; +1 030 123 4567. "
    one = personal_data.find_spans(part)
    assert [s[0] for s in one] == ["email", "card", "phone", "local_phone"]
    begin = time.perf_counter()
    found = personal_data.find_spans(part * 25_000)
    assert len(found) == 25_000 * len(one) and time.perf_counter() - begin < 30


def test_account_numbers_end_where_their_country_says():
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"  # made-up accounts
    for text, expected in ((german + " BIC COBADEFF", [german]), (f"{german} {british} 2024 EUR", [german, british]),
                           (german + "7", []), ("AB12 " + british, [british])):
        assert [text[s[1]:s[2]] for s in personal_data.find_spans(text) if s[0] == "iban"] == expected


def test_mixing_meets_targets(spark, empty):
    rows = [(i, " ".join(RANDOM.choices(["red", "blue"] if i % 4 else ["one", "two"], k=20)), "x") for i in range(400)]
    rows += [(400, None, "x"), (401, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, p string")
    labels = spark.createDataFrame([(i, "words" if i % 4 else "numbers") for i in range(0, 400, 3)] + [(5, None)],
                                   "doc_id long, domain string")
    targets = {"words": 1.0, "numbers": 1.0}
    found = mixing.mix_to_targets(docs, labels, targets).collect()
    total = sum(r.tokens for r in found)
    for d in (0, 1):
        assert abs(sum(r.tokens * r.rate * r.p[d] for r in found) / total - 0.5) < 1e-4
    assert len(found) == 402 and all(r.rate >= 0 for r in found)
    assert mixing.mix_to_targets(empty, labels, targets).count() == 0


def test_rate_expression_keeps_its_form(spark):
    rows = [(i % 7 + 1, [i / 20, 1 - i / 20]) for i in range(21)]
    members = spark.createDataFrame(rows, "tokens long, p array<double>")
    assert str(mixing.fit_rates(members, [0.98, 0.02])).count("greatest") == 1  # after several steps, as no rate falls below 0
    steps = [[0.5, -0.2], [1.5, 0.1], [-0.3, 0.4]]
    for r in members.select("p", mixing.rate_after(steps, 2).alias("rate")).collect():
        rate = 1.0
        for a, b in steps:
            rate = max(0.0, rate - (a * r.p[0] + b * r.p[1]))
        assert r.rate == rate
