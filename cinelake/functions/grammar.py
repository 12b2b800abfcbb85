"""Regex patterns for the English function words used by the text models. All expect lowercase text."""

WORD = r"\p{L}++(?:['’-]\p{L}++)*+"
DETERMINER = r"(?:the|an?|this|that|these|those|its|his|her|their|my|our|some|every)"
PRONOUN = r"(?:i|me|you|he|him|she|it|we|us|they|them|who|which|what|how|there|here|then|nothing)"
CONNECTIVE = (
    r"(?:of|in|on|at|to|by|for|from|with|about|as|and|or|nor|but|yet|when|while|once|until|if|than|despite|between"
    r"|before|after|around|near|under|behind|beyond|without|inside|outside|during|throughout|compared|overall)"
)
NEGATOR = r"(?:not|never|hardly|barely|scarcely)"
CONTRACTED_NOT = r"n['’]t"
LINKING_VERB = (
    r"(?:is|are|was|were|feels?|felt|seems?|seemed|looks|looked|sounds|sounded|stays?|stayed|remains?|remained"
    r"|becomes?|became|turn(?:s|ed)? out|end(?:s|ed)? up|(?:comes?|came) across as)"
)
DEGREE_ADVERB = (
    r"(?:very|so|too|quite|rather|really|truly|simply|mostly|often|oddly|pretty|fairly|just|always|somewhat"
    r"|extremely|absolutely|utterly|totally|incredibly|surprisingly|a bit|a little)"
)
WORD_START = r"(?<!\p{L})"
WORD_END = r"(?!\p{L})"
# The lookahead on the negators' first letters lets the regex engine skip most positions quickly.
NEGATION = rf"(?=[nhbs])(?:{WORD_START}{NEGATOR}|{CONTRACTED_NOT}){WORD_END}"
