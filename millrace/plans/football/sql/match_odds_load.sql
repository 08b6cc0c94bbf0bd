WITH markets AS (
    SELECT file_id, r, market, map_entries({{object market.value->'byBookmaker'}}) AS quotes
    FROM {{files match_odds}}, {{each doc->'data'}} AS games(r, n),
        unnest(map_entries({{object r->'odds'}})) AS entries(market)
)
SELECT file_id, r->>'eventID' AS event_id, r->>'leagueID' AS league_id, market.key AS market_key,
    market.value->>'marketName' AS market_name, offer.key AS bookmaker, offer.value->>'odds' AS odds,
    TRY_CAST(offer.value->>'available' AS BOOLEAN) AS available
FROM markets, unnest(if(len(quotes) > 0, quotes, [NULL])) AS entries(offer)
