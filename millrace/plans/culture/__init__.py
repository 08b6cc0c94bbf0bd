"""Books, artworks and music since 1950.

Reports show which years and creators were most productive across media. The feeds ``library_works``,
``artworks`` and ``recordings`` are conformed to common ``creator`` and ``year`` columns. Only the first listed
creator is used, and artworks with a free-text date such as "ca. 1984" have a null year.
"""
