"""Probabilistic automata inferred from example strings.

The examples form a prefix tree.  States whose continuations do not differ
beyond chance (a Hoeffding bound) are merged, so that what repeats in the
examples becomes a loop.  Characters are read as classes, and a class's
probability is shared by its characters.
"""

from __future__ import annotations

import math

#: Character classes; a character of none of them is a class of its own.
CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
CLASS_OF = {character: number for number, members in enumerate(CLASSES) for character in members}

#: Log2 probability of a step that no example took.
UNSEEN_BITS = -12.0


class FormatAutomaton:
    def __init__(self, examples: list[str], confidence: float = 0.05) -> None:
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self.visits, self.ends, self.steps = [0], [0], [{}]
        for example in examples:
            state = 0
            self.visits[0] += 1
            for character in example:
                symbol = CLASS_OF.get(character, character)
                if symbol not in self.steps[state]:
                    self.steps[state][symbol] = [0, len(self.steps)]
                    self.visits.append(0)
                    self.ends.append(0)
                    self.steps.append({})
                step = self.steps[state][symbol]
                step[0] += 1
                state = step[1]
                self.visits[state] += 1
            self.ends[state] += 1
        self._merge_states()

    def _differ(self, one: int, of_one: int, other: int, of_other: int) -> bool:
        return abs(one / of_one - other / of_other) > self.bound * (
            1 / math.sqrt(of_one) + 1 / math.sqrt(of_other))

    def _compatible(self, one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            if self._differ(self.ends[a], self.visits[a], self.ends[b], self.visits[b]):
                return False
            for symbol in self.steps[a].keys() | self.steps[b].keys():
                left, right = (self.steps[s].get(symbol, (0, None)) for s in (a, b))
                if self._differ(left[0], self.visits[a], right[0], self.visits[b]):
                    return False
                if left[0] and right[0]:
                    pairs.append((left[1], right[1]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton from ``into`` on."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, (count, target) in self.steps[b].items():
                if symbol in self.steps[a]:
                    self.steps[a][symbol][0] += count
                    pairs.append((self.steps[a][symbol][1], target))
                else:
                    self.steps[a][symbol] = [count, target]

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            edge = next(((state, symbol) for state in settled for symbol in sorted(
                self.steps[state], key=str) if self.steps[state][symbol][1] not in settled), None)
            if edge is None:
                return
            step = self.steps[edge[0]][edge[1]]
            match = next((s for s in settled if self._compatible(s, step[1])), None)
            if match is None:
                settled.append(step[1])
            else:
                state, step[1] = step[1], match
                self._fold(match, state)

    def bits(self, text: str) -> float:
        """Log2 probability of ``text``."""
        total, state = 0.0, 0
        for character in text:
            symbol = CLASS_OF.get(character, character)
            step = self.steps[state].get(symbol)
            if step is None:
                total += UNSEEN_BITS
                state = 0
                continue
            size = len(CLASSES[symbol]) if isinstance(symbol, int) else 1
            total += math.log2(step[0] / self.visits[state] / size)
            state = step[1]
        return total + (math.log2(self.ends[state] / self.visits[state])
                        if self.ends[state] else UNSEEN_BITS)
