"""Plain definitions of what the operators compute, for small inputs."""

import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}

#: Odd texts: none, empty, white space, one word, exact copies, a long text, control characters.
FILLER = " ".join(f"word{i}" for i in range(80))
ODD_TEXTS = [None, "", " \n\t ", "one", FILLER, FILLER, FILLER.upper(), FILLER + " more", "a b c d",
             "line one\nline one\n\nline two\r", "x\x1cy \x85 é É ß 日本語", "$" * 50, "go " * 3000,
             FILLER.replace("word7 ", "changed "), "a a a a a a"]


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def shingles(text, width=5):
    found = words(text)
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + width]) for i in range(max(len(found) - width, 0) + 1))


def components(rows):
    """(doc_id, shingles, smallest linked doc_id) by comparing all pairs."""
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return sorted((doc_id, len(s), min(sets[k][0] for k in range(len(sets)) if label[k] == label[i]))
                  for i, (doc_id, s) in enumerate(sets))
