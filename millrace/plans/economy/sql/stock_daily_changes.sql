SELECT symbol, priced_at, open, price AS close, price - open AS daily_change FROM {{rows stock_prices}}
