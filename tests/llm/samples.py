"""Made-up documents for the operators' tests, with the odd rows that real tables hold."""

from __future__ import annotations

import random
import re

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns that no operator asks for, some named like columns that operators make.
SCHEMA = "doc_id bigint, text string, source string, id bigint, good boolean, dropped_at int, size string, n_lines int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    r = random.Random(seed)
    return " ".join(f"w{min(int(r.paretovariate(0.5)), vocabulary)}x{r.randrange(5)}" for _ in range(n))


def odd_documents() -> list[tuple]:
    base = prose(1, 120)
    texts = [
        None, "", " \n\t ", "one", "ONE\n", "a b", "a  b", "a\tb", base, base, base.replace(" ", "\n"), base.upper(),
        base + " more", "é É\nshared line\nX", "Shared LINE \n\nX\r", "shared line", prose(2, 60_000), "\n\n", "x\x00y", "a b",
    ]
    return [(i * 3 + 1, t, [None, "s1", "s2"][i % 3], 7, None, 5, "big", 1) for i, t in enumerate(texts)]


def frame(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
