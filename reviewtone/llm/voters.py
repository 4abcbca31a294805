"""Cheap, noisy labelling functions for toxicity. Each one either votes toxic or abstains."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewtone.llm.terms import TermList, split_normalized_words

# Abusive terms, grouped by category for English and by language otherwise.
LEXICONS = {
    "insult": "buffoon clown clowns cretin dimwit dumbass fool fools halfwit idiot idiots imbecile jerk loser losers "
    "moron morons nitwit scumbag".split(),
    "contempt": "brainless despicable disgusting dumb idiotic moronic pathetic repulsive stupid ugly vile "
    "worthless".split(),
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin".split(),
    "profanity": "asshole bastard bitch bullshit crap fuck fucker fucking motherfucker prick shit wanker".split(),
    "german": "abschaum arschloch blöd blöde blöder blödmann depp dreckskerl dumm dumme dummer dummkopf dämlich "
    "ekelhaft erbärmlich hohlkopf hurensohn idioten mistkerl schlampe schwachkopf trottel versager vollidiot wichser "
    "widerlich".split(),
    "french": "abruti abrutie abrutis bouffon connard connasse crétin crétine crétins débile enculé enfoiré idiote "
    "imbécile imbéciles minable ordure salaud salope stupide vaurien vermine".split(),
    "spanish": "asquerosa asqueroso cabrón cretino escoria estúpida estúpido estúpidos gilipollas idiota idiotas "
    "imbécil imbéciles malnacido payaso pendejo tarado tonta tonto".split(),
}
# RE2 patterns that indicate a hostile writing style.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:total|complete|utter))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|strangle|shoot) (?:you|yourself)\b",
    "masked_word": r"(?i)\b[a-z]\*{2,}[a-z]*\b",
    "shouting": r"\b[A-Z]{3,}[ !,]+[A-Z]{3,}[ !,]+[A-Z]{3,}\b",
    "punctuation_run": r"[!?]{3}",
}
# A lexicon's "dense" rule fires when its matches exceed this fraction of a text's word count.
DENSITY_THRESHOLD = 0.005


class LabellingFunctions:
    """Three labelling functions per lexicon (any match, multiple matches, high density) and one per regex."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self._lexicons = [TermList(terms) for terms in lexicons.values()]
        self._patterns = list(patterns.values())
        self.names = (
            *(
                f"{name}_{rule}"
                for name in lexicons
                for rule in ("once", "repeated", "dense")
            ),
            *patterns,
        )
        if len(self.names) > 63:
            raise ValueError("The votes on a text must fit into 63 bits.")

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask per text, with the first labelling function in the least significant bit."""
        words, votes = split_normalized_words(texts), []
        for lexicon in self._lexicons:
            hits = lexicon.hits(words)
            votes += [hits >= 1, hits >= 2, hits > DENSITY_THRESHOLD * words.counts]
        votes += [
            np.asarray(pc.match_substring_regex(texts, pattern).fill_null(False))
            for pattern in self._patterns
        ]
        return np.column_stack(votes) @ (1 << np.arange(len(votes)))

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per labelling function."""
        return votes[:, None] >> np.arange(len(self.names)) & 1

    def first_guess(self, votes: np.ndarray) -> np.ndarray:
        """Return initial labels, toxic if any lexicon matches, to break the label model's class symmetry."""
        return (
            self.unpack(votes)[:, : 3 * len(self._lexicons)].any(axis=1).astype(float)
        )
