"""Fill-in-the-middle texts: outputs by hand, and exact restoration."""

import hashlib

import pytest

from guichet.llm import infilling


def _by_hand(key, text):
    """``form, prefix length, middle length, output`` as the definition gives them."""
    seed = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(seed[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = h[0] % (len(text) + 1), h[1] % (len(text) + 1)
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[: min(a, b)], text[min(a, b) : max(a, b)], text[max(a, b) :]
    if h[3] % 100 < 20:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("text", ["", "x", "<", "P>"])
def test_short_texts_are_restored(text):
    for key in range(200):
        form, start, end = infilling.plan(key, text)
        assert infilling.restored("".join(infilling.parts(text, form, start, end)), form) == text
