"""Near-duplicate classes by comparing every two documents, for small tables."""


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def classes(rows, percent=80):
    sets = {key: shingles(text) for key, text in rows}
    least = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if least[b] < least[a] and 100 * len(x & y) >= percent * len(x | y) > 0:
                    least[a], changed = least[b], True
    return {key: (len(sets[key]), least[key]) for key in sets}
