"""Very long texts and large benchmarks: the same results as in small pieces."""

import random

import numpy as np

from connlens.llm import contamination, toxicity, words


def test_word_hashes_do_not_depend_on_the_place(monkeypatch):
    """Words across the borders of pieces, one of them longer than several pieces."""
    rng = random.Random(3)
    some = ["w" * rng.randrange(1, 12) + str(rng.randrange(50)) for _ in range(400)] + ["long" * 100, "é漢" * 9]
    text = "  ".join(some).encode()
    alone = np.concatenate([words.word_hashes(w.encode(), (5, 7))[0] for w in some])
    for piece in (16, 64, 100_000):
        monkeypatch.setattr(words._Sums, "PIECE", piece)
        monkeypatch.setattr(words, "_SUMS", words._Sums())
        hashes, starts, ends = words.word_hashes(text, (5, 7))
        assert (hashes == alone).all()
        assert [text[a:b].decode() for a, b in zip(starts, ends)] == some


def test_code_points_before_bytes():
    text = "aé漢😀 b"
    places = [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert words.points_before(text.encode(), places).tolist() == list(range(len(text) + 1))


def test_offending_sentences_are_found_at_their_places():
    """The insult is made up; every sentence but the plain ones holds it."""
    model = np.zeros(toxicity.FEATURES + 1)
    model[-1] = -4
    model[toxicity.Sentences(b"grubface", np.array([0, 9])).index[0, 0]] = 9
    texts = ["Schön, 漢字. You grubface! Fine. Ein grubface é?", None, "", "grubface", "All is well."]
    found = toxicity.score_texts(texts, model)
    assert [[t[s["start"]:s["end"]] for s in r["sentences"]] if t else [] for t, r in zip(texts, found)] == [
        ["You grubface", "Ein grubface é"], [], [], ["grubface"], []]


def test_passages_of_many_lengths_equal_brute_force(monkeypatch):
    """Few different words, so that blocks repeat within items and across them."""
    monkeypatch.setattr(contamination, "PAIRS", 50)
    rng = random.Random(8)
    draw = lambda n: [rng.choice("abc") for _ in range(n)]
    items = [(str(k), draw(rng.choice([0, 5, 8, 12, 13, 14, 20, 27, 60]))) for k in range(25)] + [("twice", ["b"] * 30)]
    passages = contamination.Passages([(k, " ".join(w)) for k, w in items])
    for _ in range(60):
        text = draw(rng.randrange(40)) + rng.choice(items)[1][rng.randrange(4):] + draw(9) + ["x"] + ["b"] * rng.randrange(20)
        hit, found = set(), set()
        for item, own in items:
            for k in range(max(1, len(own) - 12) if own else 0):
                window = own[k:k + 13]
                for at in range(len(text) - len(window) + 1):
                    if text[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        got = contamination.scan(" ".join(text), passages)
        assert {w for r in got["runs"] for w in range(r["first_word"], r["first_word"] + r["n_words"])} == hit
        assert got["items"] == sorted(found)
