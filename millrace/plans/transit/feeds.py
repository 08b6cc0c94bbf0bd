"""Feed definitions for the five agency poll response formats. Equivalent fields share a column name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sources.documents import Feed, read_records
from millrace.sources.fields import (
    Field,
    Node,
    identifier,
    instant,
    members,
    number,
    raw,
    text,
    whole,
)

# Column that holds a record's undeclared fields as a map<string,string>.
EXTRA_FIELDS_COLUMN = "extra_fields"

_HEADER_FIELDS = {"error_code": raw("ctatt.errCd")}


def _undeclared_fields(path: str, declared_fields: str) -> Field:
    return members(path, skip=declared_fields.split(), value_type="string")


def _undeclared_resource_fields(attributes: str, relationships: str = "") -> Field:
    """Collect the undeclared fields from a record's ``attributes``, top level and ``relationships`` into one map.

    A key that collides with an earlier one is prefixed with its section name.
    """
    sections = {
        "attributes": _undeclared_fields("attributes", attributes),
        "record": _undeclared_fields("", "id attributes relationships"),
        "relationships": _undeclared_fields("relationships", relationships),
    }

    def merge_section(acc: Column, section: Column) -> Column:
        def resolve_key_collision(key: Column, _: Column) -> Column:
            return F.when(
                F.map_contains_key(acc, key), F.concat_ws(" ", section["name"], key)
            ).otherwise(key)

        renamed_fields = F.transform_keys(section["fields"], resolve_key_collision)
        return F.coalesce(F.map_concat(acc, renamed_fields), acc)

    def extract_fields(node: Node) -> Column:
        structs = [
            F.struct(F.lit(name).alias("name"), field(node).alias("fields"))
            for name, field in sections.items()
        ]
        return F.aggregate(
            F.array(*structs), F.create_map().cast("map<string,string>"), merge_section
        )

    return extract_fields


def _build_prediction_id(train: Node) -> Column:
    """Build a composite ID from station, car count, destination and countdown, as rail predictions have no ID."""
    key_fields = ("LocationCode", "Car", "DestinationCode", "Min")
    return F.concat_ws(
        "-", *[F.coalesce(identifier(name)(train), F.lit("")) for name in key_fields]
    )


def _flatten_route_trains(document: Node) -> Column:
    """Flatten the trains of all routes into one array of ``{"route": name, "train": {...}}`` objects."""

    def extract_trains(route: Column) -> Column:
        route_name = text("@name")(Node(route)).alias("route")
        trains = Node(route).at("train").one_or_many()
        return F.transform(
            trains,
            lambda train: F.to_variant_object(
                F.struct(route_name, train.alias("train"))
            ),
        )

    return F.flatten(
        F.transform(document.at("ctatt.route").one_or_many(), extract_trains)
    )


PREDICTIONS = Feed(
    "predictions",
    records="data",
    header=_HEADER_FIELDS,
    fields={
        "prediction_id": identifier("id"),
        "route_id": text("relationships.route.data.id"),
        "station_id": text("relationships.stop.data.id"),
        "vehicle_id": text("relationships.vehicle.data.id"),
        "direction_id": whole("attributes.direction_id"),
        "arrival_time": instant("attributes.arrival_time"),
        "departure_time": instant("attributes.departure_time"),
        "status": text("attributes.status"),
        EXTRA_FIELDS_COLUMN: _undeclared_resource_fields(
            "direction_id arrival_time departure_time status", "route stop vehicle"
        ),
    },
)

ROUTES = Feed(
    "routes",
    records="data",
    header=_HEADER_FIELDS,
    fields={
        "route_id": text("id"),
        "route_type": whole("attributes.type"),
        "long_name": text("attributes.long_name"),
        EXTRA_FIELDS_COLUMN: _undeclared_resource_fields("type long_name"),
    },
)

RAIL_PREDICTIONS = Feed(
    "rail_predictions",
    records="Trains",
    header=_HEADER_FIELDS,
    fields={
        "prediction_id": _build_prediction_id,
        "route_id": text("Line"),
        "station_id": text("LocationCode"),
        "station_name": text("LocationName"),
        "cars": whole("Car"),
        "destination_id": text("DestinationCode"),
        "destination_name": text("DestinationName"),
        "minutes_away": identifier("Min"),
        EXTRA_FIELDS_COLUMN: _undeclared_fields(
            "", "Line LocationCode LocationName Car DestinationCode DestinationName Min"
        ),
    },
)

TRAIN_ARRIVALS = Feed(
    "train_arrivals",
    records=lambda document: document.at("ctatt.eta").one_or_many(),
    header=_HEADER_FIELDS,
    fields={
        "route_id": text("rt"),
        "station_id": text("staId"),
        "station_name": text("staNm"),
        "vehicle_id": text("rn"),
        "direction_id": whole("trDr"),
        "arrival_time": instant("arrT"),
        "is_approaching": text("isApp"),
        "is_scheduled": text("isSch"),
        EXTRA_FIELDS_COLUMN: _undeclared_fields(
            "", "rt staId staNm rn trDr arrT isApp isSch"
        ),
    },
)

TRAIN_POSITIONS = Feed(
    "train_positions",
    records=_flatten_route_trains,
    header=_HEADER_FIELDS,
    fields={
        "route_id": text("route"),
        "station_id": text("train.nextStaId"),
        "station_name": text("train.nextStaNm"),
        "vehicle_id": text("train.rn"),
        "direction_id": whole("train.trDr"),
        "arrival_time": instant("train.arrT"),
        "latitude": number("train.lat"),
        "longitude": number("train.lon"),
        "heading": identifier("train.heading"),
        "is_approaching": text("train.isApp"),
        "is_delayed": text("train.isDly"),
        EXTRA_FIELDS_COLUMN: _undeclared_fields(
            "train", "nextStaId nextStaNm rn trDr arrT lat lon heading isApp isDly"
        ),
    },
)

PREDICTION_FEEDS = (PREDICTIONS, RAIL_PREDICTIONS, TRAIN_ARRIVALS)
MOVEMENT_FEEDS = (*PREDICTION_FEEDS, TRAIN_POSITIONS)
ALL_FEEDS = (*MOVEMENT_FEEDS, ROUTES)


def read_accepted_records(
    polls: DataFrame, feeds: tuple[Feed, ...], *, keep_empty: bool = False
) -> DataFrame:
    """Return the records from polls that are valid JSON and report no error.

    With ``keep_empty``, an accepted poll without records produces one row with a null ``record_index``.
    """
    records = read_records(polls, *feeds, keep_empty=True)
    is_accepted = F.col("readable") & (F.coalesce("error_code", F.lit("0")) == "0")
    return records.filter(
        is_accepted if keep_empty else is_accepted & F.col("record_index").isNotNull()
    )
