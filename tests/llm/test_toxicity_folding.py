"""Digits and signs that stand for letters, beside those that don't."""

import pytest

from dialmerge.llm import toxicity


# made-up spellings of mild insults
@pytest.mark.parametrize("text, folded", [
    ("1d10t", "idiot"), ("l0053r", "looser"), ("a55hole", "asshole"), ("$tupid", "stupid"), ("@sshole", "asshole"), ("a$$", "ass"),
    ("idiot!!", "idiot"), ("1455 and 10.50", "1455 and 10 50"), ("$45, 30$ or $1,000!", "45 30 or 1 000"), (None, "")])
def test_substitutes_become_letters_only_in_words(text, folded):
    assert toxicity.fold(text).strip() == folded


def test_addressed_insults_count():
    terms = {" idiot ": 3.0, " asshole ": 3.0}
    plain, *others = toxicity.measure(["an idiot", "@idiot", "@sshole", "1d10t", "$5"], terms)[:, 1]
    assert all(o == plain for o in others[:3]) and others[3] == 0
