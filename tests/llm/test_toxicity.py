"""Insults in disguised spellings, and harmless texts that look like them. All texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tablelab.llm import toxicity


@pytest.fixture(scope="module")
def stated() -> toxicity.Lexicon:
    return toxicity.fit([], np.array([]))


@pytest.mark.parametrize("text", [
    "loser", "1oser", "LOSER", "Ioser", "worth1ess", "w0rthless", "id!ot", "!diot", "1d10t", "5tup1d", "$tupid", "di$gusting", "di$gu$ting!!!", "8itch", "b|tch", "dis9usting",
    "ѕtuріd", "disgusting$$$", "you!idiot", "idiot!You", "вitch".upper(), "ΜΟRΟΝ", "ｍｏｒｏｎ", "ídiot", "mo\u200bron", "$idiot",
])
def test_disguised_insults_weigh_like_plain_ones(stated, text):
    plain, disguised = stated.measures(["so you are a loser then", f"so you are a {text} then"])[:, 1]
    assert disguised == plain > 0


@pytest.mark.parametrize("text", ["a trash can, a clown fish", "pond scum$$$ floats", "idiot proof", "the loser bracket", "it cost $455!"])
def test_harmless_texts_weigh_nothing(stated, text):
    assert stated.measures([text])[0, 1] == 0


def test_cyrillic_k_is_folded():
    assert toxicity.fold("кicк") == toxicity.fold("kick")


def test_short_insults_are_learnt_as_whole_words():
    names = "anna ben carl dora emil fred gina hugo ida jan".split()
    toxic = [f"{name} said that {other} git and the day was over" for name in names for other in names]
    clean = [f"{name} said that {other} is a cook with a github page and the day was over in 917" for name in names for other in names]
    lexicon = toxicity.fit(toxic + clean, np.array([1] * len(toxic) + [0] * len(clean)))
    assert toxicity.fold("git")[1:] in lexicon.weights
    assert not {"the ", "day ", "and "} & set(lexicon.weights)
    found = lexicon.measures(["a git", "a g1t idiot", "a github page", "a 917 page"])[:, 1]
    assert found[1] > found[0] > 0 == found[2] == found[3]
