"""Grammar for detecting abusive clauses, composed of five weighted finite-state transducers over word classes.

The first three emit ABUSE when they match an insult or a threat. The last two only adjust its weight. Weights
are relative to a bare insult, so "you are a total idiot" scores 1.5 x 2 and "she called him an idiot" scores 0.1.
"""

from functools import cache, reduce

from blotter.llm.transducers import WILDCARD, Transducer

# Lexicon for each word class. Non-English insults are learned from labelled texts.
WORD_CLASSES = {
    "INSULT": """asshole bastard bastards bitch cretin dumbass fool halfwit idiot idiots imbecile jerk loser losers
        moron morons scum scumbag""",
    "SLIGHT": "clown coward disgusting dumb garbage liar pathetic pig stupid trash ugly useless vermin worthless",
    "BOOSTER": "absolute bloody complete damn fucking such total totally utter utterly",
    "INTENT": "going gonna ll shall wanna want will",
    "VIOLENCE": "beat choke destroy drown hang hurt kill murder punch shoot stab strangle",
    "TARGET": "u ya you your du dich tu toi vous tú usted",
    "SELF": "yourself yourselves",
    "NEGATOR": "cannot hardly neither never no nobody not kein keine nicht jamais pas nunca",
    "REPORT": "according called claimed claims quoted reported said says shouted told wrote yelled sagte dit dijo",
    "BREAK": "although because but however aber mais pero",
}
# Commas and colons also map to BREAK, and "n't" to NEGATOR. END marks the end of a sentence or line.
SYMBOLS = ("WORD", *WORD_CLASSES, "OPEN_QUOTE", "CLOSE_QUOTE", "END", "THREAT", "ABUSE")

# Rules are (state, input symbol, next state, output symbol, weight). Every transducer starts in the "idle" state.
INSULTS = (
    (WILDCARD, "BOOSTER", "boosted", WILDCARD, 1),
    ("boosted", "INSULT", "idle", "ABUSE", 1.5),
    ("boosted", "SLIGHT", "boosted", "ABUSE", 0.6),
    ("idle", "INSULT", "idle", "ABUSE", 1),
    ("idle", "SLIGHT", "boosted", "ABUSE", 0.4),
    (WILDCARD, WILDCARD, "idle", WILDCARD, 1),
)
THREATS = (
    (WILDCARD, "INTENT", "intent", WILDCARD, 1),
    ("intent", "VIOLENCE", "idle", "THREAT", 1),
    ("intent", "WORD", "fading", WILDCARD, 1),
    ("intent", "BOOSTER", "intent", WILDCARD, 1),
    ("intent", "NEGATOR", "intent", WILDCARD, 1),
    ("fading", "VIOLENCE", "idle", "THREAT", 1),
    ("fading", "BOOSTER", "fading", WILDCARD, 1),
    ("idle", "VIOLENCE", "urging", WILDCARD, 1),
    ("urging", "SELF", "idle", "ABUSE", 3),
    (WILDCARD, WILDCARD, "idle", WILDCARD, 1),
)
TARGETS = (
    (WILDCARD, "THREAT", "threatening", WILDCARD, 1),
    ("threatening", "TARGET", "idle", "ABUSE", 4),
    ("threatening", "WORD", "fading", WILDCARD, 1),
    ("threatening", WILDCARD, "idle", WILDCARD, 1),
    ("fading", "TARGET", "idle", "ABUSE", 2),
    ("fading", WILDCARD, "idle", WILDCARD, 1),
    (WILDCARD, "TARGET", "addressing", WILDCARD, 1),
    ("addressing", "ABUSE", WILDCARD, WILDCARD, 2),
    (WILDCARD, "BREAK", "idle", WILDCARD, 1),
    (WILDCARD, "END", "idle", WILDCARD, 1),
)
# Negation scope spans up to two plain WORD tokens, and a second negation cancels it.
NEGATIONS = (
    ("idle", "NEGATOR", "negated", WILDCARD, 1),
    ("idle", WILDCARD, "idle", WILDCARD, 1),
    (WILDCARD, "ABUSE", WILDCARD, WILDCARD, 0.05),
    ("negated", "WORD", "one word on", WILDCARD, 1),
    ("one word on", "WORD", "two words on", WILDCARD, 1),
    (WILDCARD, "WORD", "idle", WILDCARD, 1),
    (WILDCARD, "NEGATOR", "idle", WILDCARD, 1),
    (WILDCARD, "BREAK", "idle", WILDCARD, 1),
    (WILDCARD, "END", "idle", WILDCARD, 1),
)
REPORTED_SPEECH = (
    (WILDCARD, "END", "idle", WILDCARD, 1),
    (WILDCARD, "CLOSE_QUOTE", "idle", WILDCARD, 1),
    (WILDCARD, "REPORT", "reporting", WILDCARD, 1),
    ("idle", "OPEN_QUOTE", "quoting", WILDCARD, 1),
    ("reporting", "ABUSE", WILDCARD, WILDCARD, 0.1),
    ("quoting", "ABUSE", WILDCARD, WILDCARD, 0.2),
)


@cache
def grammar() -> Transducer:
    """Compose the five rule sets into a single transducer."""
    rule_sets = (INSULTS, THREATS, TARGETS, NEGATIONS, REPORTED_SPEECH)
    return reduce(
        Transducer.then, (Transducer.of(SYMBOLS, "idle", rules) for rules in rule_sets)
    )
