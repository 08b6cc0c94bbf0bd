"""A morning briefing from stock bars, company headlines and trending searches.

Shows where news and search interest diverge from price performance. The ``stocks``, ``company_news`` and
``hot_searches`` feeds are appended incrementally. Bars and headlines are enriched at read time with their ticker's
current sector from the ``sectors`` feed. A bar may be ingested more than once; reports use the latest version.
"""
