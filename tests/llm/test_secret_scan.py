"""Secret patterns on invented credentials, and the network's held-out findings."""

import random
import string

from riskwise.llm.secret_scan import KINDS, Taken, candidates, fit, pattern_spans, scan, windows


def spans(text):
    return [f"{KINDS[k]}:{a}:{b}" for a, b, k in pattern_spans(text)]


def test_patterns():
    # All credentials here are made up for the test.
    assert spans('my Password = "abcd1234" ok') == ["assign:3:23"]
    assert spans("token=abcdefg") == [] and spans("token=short1 secret:longer-1") == ["assign:13:28"]
    assert spans("é AKIAABCDEFGHIJKL") == ["access:2:18"] and spans("AKIAABCDEFGHIJK") == []
    assert spans("f" * 31) == [] and spans("x" + "0f" * 20000) == ["hex:1:40001"]
    assert spans("api_key: " + "a1" * 16) == ["assign:0:41", "hex:9:41"]
    assert spans("token = api_key: abcdefgh") == []


def made_up(rng, n):
    """Random keys in random sentences, and long harmless names."""
    out = []
    for i in range(n):
        key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(rng.randint(24, 40))) + "47"
        name = "-".join(rng.choice(["report", "summer", "city", "view", "page", "index"]) for _ in range(4)) + f"-{rng.randint(10, 99)}"
        out.append((f"some words {key if i % 2 else name} and more", i % 2))
    return out


def test_network_tells_keys_from_names():
    rng = random.Random(4)
    rows = [(windows(t, *candidates(t)[0])[0], y) for t, y in made_up(rng, 1200)]
    net = fit([w for w, _ in rows[:900]], [y for _, y in rows[:900]])
    found = net.probability([w for w, _ in rows[900:]]) >= net.threshold
    truth = [bool(y) for _, y in rows[900:]]
    assert sum(f and t for f, t in zip(found, truth)) >= 0.9 * sum(truth)
    assert sum(f and not t for f, t in zip(found, truth)) <= 0.05 * len(truth)


def test_rare_findings_are_found():
    # Made-up keys, of which one in ten is known to be a finding.
    rng = random.Random(5)
    rows = [(windows(t, *candidates(t)[0])[0], int(y and rng.random() < 0.1)) for t, y in made_up(rng, 6000)]
    net = fit([w for w, _ in rows[:4000]], [y for _, y in rows[:4000]])
    findings = [w for w, y in rows[4000:] if y]
    assert (net.probability(findings) >= net.threshold).mean() >= 0.9


def test_scan_of_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (None, "token=abcdefgh"), (3, "token=abcdefgh"), (3, "token=abcdefgh")]).selectExpr("*", "1 AS spans")
    got = scan(docs, None).collect()
    assert sorted(len(r.spans) for r in got) == [0, 0, 1, 1, 1]
    assert scan(documents([]), fit([], [])).count() == 0


def test_overlaps_match_a_plain_search():
    rng = random.Random(6)
    for _ in range(200):
        given = [(a, a + rng.randint(1, 9), 0) for a in rng.choices(range(60), k=rng.randrange(6))]
        taken = Taken(given)
        for start in range(60):
            end = start + rng.randint(1, 5)
            assert taken.overlaps(start, end) == any(a < end and start < b for a, b, _ in given)


def test_a_text_of_very_many_hashes(documents):
    # Made-up hashes; comparing each candidate with each match would take minutes.
    rng = random.Random(7)
    net = fit([windows(t, *candidates(t)[0])[0] for t, _ in made_up(rng, 400)], [y for _, y in made_up(rng, 400)])
    text = " ".join(f"{rng.getrandbits(128):032x} Name-of-page-{i:05}" for i in range(100_000))
    found = scan(documents([(1, text)]), net).first().spans
    assert sum(s.kind == 2 for s in found) == 100_000
