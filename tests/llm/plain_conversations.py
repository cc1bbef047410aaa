"""Pure Python reference implementations of the conversation operators. All turns are synthetic."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def group_by_conversation(rows):
    """Map each conversation ID to its sorted (turn, role, text) tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def find_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def reference_repair(turns):
    """Return the fault counts, cost, audit and repaired turns using memoized exhaustive search."""
    faults = find_faults(turns)
    insertions = [
        roles for n in range(3) for roles in product(("user", "assistant"), repeat=n)
    ]

    @cache
    def find_best_repair(index, initials):
        candidates = []
        for inserted in insertions:
            insert_edit = (
                2 * len(inserted),
                "I" * len(inserted),
                [(role, "") for role in inserted],
            )
            prefix = initials + "".join(role[0] for role in inserted)
            if index == len(turns):
                candidates += (
                    [insert_edit] if re.fullmatch("(s?(ua)+)?", prefix) else []
                )
                continue
            _, role, text = turns[index]
            edits = [(3, "D", [])]
            if faults[index] in (None, "truncated"):
                penalty = faults[index] == "truncated"
                edits.append((penalty, "K", [(role, text)]))
                edits += [
                    (2 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
            for edit in edits:
                next_prefix = prefix + "".join(role[:1] or "?" for role, _ in edit[2])
                if re.fullmatch("s?(ua)*u?", next_prefix):
                    rest = find_best_repair(
                        index + 1, re.sub("(ua)+", "ua", next_prefix)
                    )
                    candidates.append(
                        tuple(a + b + c for a, b, c in zip(insert_edit, edit, rest))
                    )
        return min(candidates)

    turn_numbers = {turn for turn, _, _ in turns} - {None}
    initials = [role[:1] for _, role, _ in turns]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(initials)),
        *find_best_repair(0, ""),
    )


def build_reference_trie(sequences):
    """Return one row per trie node. The last field lists the conversations ending at that node."""
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(sequences, key=lambda x: (x is None, x)):
        for depth in range(len(sequences[conv_id]) + 1):
            ids_by_prefix[tuple(sequences[conv_id][:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    subtrees, nodes = defaultdict(list), []
    for prefix in ids_by_prefix:
        for depth in range(len(prefix) + 1):
            subtrees[prefix[:depth]].append(prefix)
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = subtrees[prefix]
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(conv_ids),
                child_counts[prefix],
                sum(not child_counts[node] for node in subtree),
                sum(
                    (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                    for node in subtree
                    if node
                ),
                [
                    member_id
                    for member_id in conv_ids
                    if len(sequences[member_id]) == len(prefix)
                ],
            )
        )
    return nodes


def generate_messy_conversations(rng, count, max_turns):
    """Generate rows covering every fault type, plus ties, gaps, nulls and repeated texts."""
    roles = [*["user", "assistant"] * 4, "system", "tool", "User", "sage", "", None]
    texts = [
        None,
        "",
        " \n",
        "Hi.",
        "Hi.",
        "Sí?\t",
        "cut off",
        "é",
        "\x00!",
        "Done.\xa0",
    ]
    rows = []
    for conv_id in range(-7, count - 7):
        for turn in range(rng.randint(1, max_turns)):
            text = rng.choice(texts) if rng.random() < 0.4 else f"{rng.random()}."
            turn_number = rng.choice([turn] * 7 + [turn + 1, None])
            rows.append((conv_id, turn_number, rng.choice(roles), text))
    return rows + rows[:5]
