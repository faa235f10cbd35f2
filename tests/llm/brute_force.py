"""Plain Python statements of what the text operators return, for small inputs."""

import re


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1)))


def similar_groups(texts, width, percent=80):
    """{id: smallest id reachable} over all pairs of texts."""
    sets = {key: shingles(text, width) for key, text in texts.items()}
    root = {key: key for key in texts}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(texts)
    for place, one in enumerate(keys):
        for other in keys[place + 1 :]:
            common = len(sets[one] & sets[other])
            if sets[one] and sets[other] and 100 * common >= percent * len(sets[one] | sets[other]):
                low, high = sorted((find(one), find(other)))
                root[high] = low
    return {key: find(key) for key in texts}
