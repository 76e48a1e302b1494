"""Stop words, whose frequency in a text distinguishes prose from lists, labels and code."""

# Common articles, prepositions, conjunctions, pronouns and auxiliaries of each language.
_STOP_WORDS_BY_LANGUAGE = {
    "en": """a about after all also an and any are as at be because been before but by can could
        did do does for from had has have he her his how i if in into is it its may more most no
        not of on one only or other our out over she should so some such than that the their them
        then there these they this those to under up was we were what when where which while who
        will with would you your""",
    "de": """aber als am an auch auf aus bei bis da das dass dem den der des die diese durch ein
        eine einem einen einer er es für gegen haben hat ich ihr im in ist kann man mit nach nicht
        noch nur oder sein sich sie sind so über um und unter vom von vor war was wenn werden wie
        wir wird wurde zu zum zur""",
    "fr": """à au aussi aux avec ce ces cette comme dans de des du elle en entre est et été être il
        ils je la le les leur mais même ne nous on ont ou où par pas plus pour que qui sa sans se
        ses si son sont sous sur tout un une vous y""",
    "es": """a al como con cuando de del desde donde el ella en entre era es esta este fue ha han
        hasta hay la las le lo los más muy ni no nos o para pero por porque que se ser si sin sobre
        son su sus también todo un una y ya""",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
