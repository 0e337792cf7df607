"""Made-up texts for the tests, among them odd ones."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "\n\t \r\n", "one", "  two  words ", "a b c d", "x" * 3000, "▁ mark ▁▁ed", "tab\tand\x0bfeed\x0c",
       "naïve café ① ﬁ     end", "<s> </s> <unk> <0x41>", "日本語 テキスト", "🙂🙂 ok \x00 nul", "rep " * 300]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(words))


def rows(texts, lang="en"):
    return [(i, text, lang, f"s{i % 2}", None if text is None else len(text)) for i, text in enumerate(texts)]
