"""A generalised suffix automaton: the minimal automaton recognising every token substring of several templates."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. Its suffix link points to their shorter suffixes."""

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self.moves: list[dict] = [{}]
        self.links, self.lengths = [-1], [0]
        for tokens in templates:
            state = 0
            for token in tokens:
                state = self._extend(state, token)
        self.places = self._places(templates)

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each token, if at least ``min_length`` long."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        vocabulary = self.moves[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self.moves[last_state]:
            return self._exactly_one_longer(last_state, token)
        new_state = self._add({}, 0, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exactly_one_longer(state, token)
        return new_state

    def _exactly_one_longer(self, state: int, token: Hashable) -> int:
        """Return the transition target for ``token``, cloning it if it also represents longer substrings."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict, link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _places(
        self, templates: Sequence[Sequence[Hashable]]
    ) -> list[dict[int, tuple[int, list[int]]]]:
        """Return, per state and template, the length and end positions of the longest suffix found in that template."""
        occurrences: list[dict] = [{} for _ in self.moves]
        for template_index, tokens in enumerate(templates):
            for end, _, state in self.matching_statistics(tokens):
                while state > 0:
                    occurrences[state].setdefault(
                        template_index, (self.lengths[state], [])
                    )[1].append(end)
                    state = self.links[state]
        for state in sorted(range(1, len(occurrences)), key=self.lengths.__getitem__):
            occurrences[state] = occurrences[self.links[state]] | occurrences[state]
        return occurrences
