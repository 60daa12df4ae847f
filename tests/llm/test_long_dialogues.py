"""Dialogues from each speaker's view against a plain rendering. All turns are made up for the test."""

from __future__ import annotations

import random

from marketlens.llm.chat import PART_TURNS, rotate_perspectives


def plain_views(rows: list[tuple]) -> dict[tuple, tuple[str, list[str]]]:
    """Text and learned words of each (conversation, speaker, part), by loops over the turns."""
    views = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((t or 0), s or "unknown", x or "") for c, t, s, x in rows if c == conv)
        scenes = [t for t in turns if t[1] == "system"]
        for part in {t[0] // PART_TURNS for t in turns}:
            own = [t for t in turns if t[0] // PART_TURNS == part]
            shown = (scenes[:1] if scenes and scenes[0][0] // PART_TURNS < part else []) + own
            for me in {t[1] for t in own} - {"system"}:
                text, learned = "", []
                for _, speaker, words in shown:
                    words = words.replace("<|", "< |") + "<|end|>\n"
                    name = speaker.replace("<|", "< |").replace("|>", "| >").replace("\n", " ")
                    text += "<|assistant|>\n" if speaker == me else "<|system|>\n" if speaker == "system" else f"<|user name={name}|>\n"
                    text += words
                    learned += [words] if speaker == me else []
                views[conv, me, part] = (text, learned)
    return views


def test_every_view_matches_a_plain_rendering(spark):
    rng = random.Random(2)
    rows = [(0, 0, "system", "Be kind."), (0, 3, "system", "Be brief."), (1, 2, "a|>\nb", "x<|end|>y"), (1, 2, None, None), (None, None, "c", "é")]
    rows += [(0, t, rng.choice(["ann", "bob"]) if t < 600 else "late", f"turn {t}") for t in range(1, 701)]
    rows += [(k, t, rng.choice(["system", "ann", "bob", "cy"]), "hi") for k in range(2, 12) for t in range(rng.randrange(9))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = rotate_perspectives(turns).collect()
    assert len(got) == len({(r.conv_id, r.perspective, r.part) for r in got})
    found = {(r.conv_id, r.perspective, r.part): (r.text, [r.text[s.start : s.end] for s in r.learned]) for r in got}
    assert found == plain_views(rows)
    late = found[0, "late", 1][0]
    assert late.startswith("<|system|>\nBe kind.") and (0, "late", 0) not in found
    assert rotate_perspectives(turns.limit(0)).isEmpty()
