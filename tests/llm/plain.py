"""The same results computed one text at a time in plain Python, to compare with."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    if 0 < len(words) < size:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def near_duplicates(rows: list[tuple], size: int, percent: int = 80) -> dict:
    """Compares all pairs. Maps each id to (set size, least reachable id)."""
    sets = {i: shingles(text, size) for i, text in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if not x or not y or 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                continue
            common = len(x & y)
            if 100 * common >= percent * (len(x) + len(y) - common):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple]:
    """Base spans as (start, kind number, kind, end), in order."""
    text, found = text or "", []
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(re.sub("[^0-9]", "", s)) <= 19 and _luhn(re.sub("[^0-9]", "", s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
    ]
    for rank, (kind, pattern, valid) in enumerate(kinds):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
    return sorted(found)


def exact_duplicates(rows: list[tuple]) -> dict:
    """Maps each id to (kept id, group size, digest)."""
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in rows}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    return {i: (min(groups[t]), len(groups[t]), sha256(t)) for i, t in texts.items()}


def quality(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def targets(rows: list[tuple], weights=(5, 2, 1), most: int = 3) -> dict:
    """Maps each source to (own words, words to supply), sharing excess until none is above its cap."""
    own = Counter()
    for source, text in rows:
        own[source] += len(WORD.findall(text or ""))
    names = sorted(own, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(own.values()), set()
    while True:
        rest = total - sum(most * own[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        share = {s: most * own[s] if s in capped else rest * weight[s] / free for s in names}
        above = {s for s in names if s not in capped and share[s] >= most * own[s]}
        if not above:
            return {s: (own[s], share[s]) for s in names}
        capped |= above


def word_scores(rows: list[tuple]) -> tuple[int, dict]:
    """Training tokens, and for each id (held out, tokens, known tokens, log10 score)."""
    texts = {i: [*WORD.findall((text or "").translate(ASCII_LOWER)), None] for i, text in rows}
    out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(word for i, words in texts.items() if not out[i] for word in words)
    n = sum(counts.values())
    whole = n + 0.5 * (len(counts) + 1)
    return n, {i: (out[i], len(words), sum(counts[w] > 0 for w in words),
                   sum(math.log10((counts[w] + 0.5) / whole) for w in words)) for i, words in texts.items()}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_encoding(name: str, pattern: str):
    import tiktoken

    with open(tokenizer_file(name), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def secrets(text: str | None) -> list[tuple]:
    """Spans of known formats as (start, kind number, kind, end), in order."""
    text, found = text or "", []
    kinds = [
        ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    for rank, (kind, pattern, valid) in enumerate(kinds):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if valid(m)]
    return sorted(found)


def collocations(rows: list[tuple], longest: int = 3, least: int = 10, top: int = 2000) -> list[tuple]:
    """Counts all phrases of (lang, text) rows: lang, rank, phrase, a, l, r, n, score."""
    result, counts, total = [], defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score)
                   for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top])]
    return result


def prefix_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and ends_sha256 of each beginning."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, convs in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(convs) - 1) * len(p[-1][1].encode()) if p else 0
    return [(min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), children[p], leaves[p], saved[p],
             sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(p)))) for p, convs in members.items()]
