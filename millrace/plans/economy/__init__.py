"""Stock prices, coin prices and employment compared with inflation.

Prices come from the ``stock_history`` (CSV) and ``coin_prices`` feeds and are joined to ``price_index`` on month.
``labor_series`` contains consumer prices, unemployment and employment by industry, which are joined on period.
Sources revise their data, so the latest valid value is used and a missing-value marker never overwrites a number.
"""
