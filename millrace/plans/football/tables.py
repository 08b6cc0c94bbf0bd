"""Club season, match and betting tables, parsed from API responses with objects keyed by minute, player or market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.nested import map_to_struct_array, or_no_items
from millrace.functions.text import first_non_empty
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import drop_nulls, project
from millrace.sources.documents import FILE_ORDER, Feed, read_records
from millrace.sources.fields import (
    Field,
    day,
    each,
    flag,
    identifier,
    map_of,
    record,
    text,
    map_field,
    whole,
)
from millrace.sources.lake import FILES_TABLE

# Minimum number of games for a formation to qualify as a club's main formation.
MAIN_FORMATION_GAMES = 10

# Keys in a game's per-player results that hold team totals.
SIDES = ("home", "away")

SEASON_KEYS = ("league", "season", "team_id")
SEASON_DETAILS = ("main_formation_games",)


def _minute_segments_field(path: str) -> Field:
    """Parse an object keyed by match time segment into an array of ``(segment, total)`` sorted by segment."""

    def to_segment_struct(entry: Column) -> Column:
        segment = F.coalesce(first_non_empty(entry["key"]), F.lit("unknown_time"))
        return F.struct(segment.alias("segment"), entry["value"].alias("total"))

    return map_field(
        map_of(path, whole("total")),
        lambda totals: or_no_items(
            F.sort_array(F.transform(F.map_entries(totals), to_segment_struct))
        ),
    )


def _duels_field(path: str = "") -> Field:
    prefix = f"{path}." if path else ""
    return record(
        duels_won=whole(f"{prefix}duels_won"),
        duels_attempted=whole(f"{prefix}duels_attempted"),
    )


def _keyed_list_field(
    path: str, key_name: str, value_field: Field, skip: tuple[str, ...] = ()
) -> Field:
    return map_field(
        map_of(path, value_field, skip),
        lambda entries: map_to_struct_array(entries, key_name),
    )


CLUB_STATS = Feed(
    "club_stats",
    records=None,
    fields={
        "league": text("response.league.name"),
        "season": whole("response.league.season"),
        "team_id": whole("response.team.id"),
        "team_name": text("response.team.name"),
        "played": whole("response.fixtures.played.total"),
        "wins": whole("response.fixtures.wins.total"),
        "goals_for": whole("response.goals.for.total.total"),
        "goals_against": whole("response.goals.against.total.total"),
        "goal_minutes": _minute_segments_field("response.goals.for.minute"),
        "yellow_cards": _minute_segments_field("response.cards.yellow"),
        "lineups": each(
            "response.lineups",
            record(formation=text("formation"), played=whole("played")),
        ),
    },
)

MATCHES = Feed(
    "matches",
    records="matches",
    fields={
        "match_id": identifier("id"),
        "status": text("status"),
        "league": text("competition.name"),
        "season_start": day("season.startDate"),
        "home_team": text("homeTeam.name"),
        "away_team": text("awayTeam.name"),
        "home_goals": whole("score.fullTime.home"),
        "away_goals": whole("score.fullTime.away"),
    },
)

_QUOTES = _keyed_list_field(
    "byBookmaker", "bookmaker", record(odds=text("odds"), available=flag("available"))
)

MATCH_ODDS = Feed(
    "match_odds",
    records="data",
    fields={
        "event_id": text("eventID"),
        "league_id": text("leagueID"),
        "season": text("info.seasonWeek"),
        "markets": _keyed_list_field(
            "odds", "market_key", record(market_name=text("marketName"), quotes=_QUOTES)
        ),
        "players": _keyed_list_field(
            "players", "player_id", record(name=text("name"), team_id=text("teamID"))
        ),
        "player_stats": _keyed_list_field(
            "results.game", "player_id", _duels_field(), skip=SIDES
        ),
        **{f"{side}_totals": _duels_field(f"results.game.{side}") for side in SIDES},
    },
)


@dataset("club_seasons", FILES_TABLE)
def club_seasons(files: DataFrame) -> DataFrame:
    """Return the statistics from the latest file for each league, season and club."""

    def to_sort_key(lineup: Column) -> Column:
        return F.struct(
            (-lineup["played"]).alias("rank"), lineup["formation"].alias("formation")
        )

    eligible_lineups = F.filter(
        "lineups", lambda lineup: lineup["played"] >= MAIN_FORMATION_GAMES
    )
    main_lineup = F.array_min(F.transform(eligible_lineups, to_sort_key))
    valid_records = drop_nulls(read_records(files, CLUB_STATS), *SEASON_KEYS)
    return project(
        newest_per_key(valid_records, SEASON_KEYS, FILE_ORDER),
        *SEASON_KEYS,
        "team_name",
        "played",
        "wins",
        "goals_for",
        "goals_against",
        goals_per_game=F.try_divide("goals_for", "played"),
        goal_minutes="goal_minutes",
        yellow_cards="yellow_cards",
        main_formation=main_lineup["formation"],
        main_formation_games=-main_lineup["rank"],
    )


@dataset("matches", FILES_TABLE)
def matches(files: DataFrame) -> DataFrame:
    """Return the latest record for each match."""
    valid_records = drop_nulls(read_records(files, MATCHES), "match_id")
    return newest_per_key(valid_records, ["match_id"], FILE_ORDER).select(
        *MATCHES.fields
    )


@dataset("betting_events", FILES_TABLE)
def betting_events(files: DataFrame) -> DataFrame:
    """Return all landed events, including duplicates, with arrays of markets, players and player statistics."""
    return read_records(files, MATCH_ODDS).drop("feed")


@dataset("betting_quotes", betting_events)
def quotes(events: DataFrame) -> DataFrame:
    """Explode to one row per event, market and bookmaker. A market without bookmakers yields one null-quote row."""
    event_cols = ["file_id", "event_id", "league_id"]
    markets = events.select(*event_cols, F.inline("markets"))
    market_quotes = markets.select(
        *event_cols, "market_key", "market_name", F.inline_outer("quotes")
    )
    return market_quotes.select(
        *event_cols, "market_key", "market_name", "bookmaker", "odds", "available"
    )
