"""Classify HTML elements by the keywords in their class, id and role attributes."""

from __future__ import annotations

import re

# Keywords commonly used in these attributes.
NAME_GROUPS = {
    "content": "article body content entry main post prose story text",
    "comments": "comment comments commentlist discussion disqus feedback replies reply respond "
    "responses reviews thread",
    "chrome": "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner "
    "breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination paywall popup promo promoted rail recommended related search share "
    "sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar "
    "trending widget widgets",
    "top": "head header top bottom",
}
BOILERPLATE_GROUPS = frozenset(["comments", "chrome"])

_WORD_TO_GROUP = {
    word: group for group, words in NAME_GROUPS.items() for word in words.split()
}
# Names like tag-social or has-sidebar describe an element's topic or neighbours, not its role.
_WORD = re.compile(r"(?<![\w-])(?:tag|category|has|with|no)-\S*|[A-Z]?[a-z]+|[A-Z]+")


def match_name_groups(names: str) -> frozenset[str]:
    """Return the ``NAME_GROUPS`` keys that have a keyword in ``names``."""
    words = map(str.lower, _WORD.findall(names))
    return frozenset(_WORD_TO_GROUP[word] for word in words if word in _WORD_TO_GROUP)
