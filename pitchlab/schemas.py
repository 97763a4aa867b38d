"""Fixed schemas of the landed files and of the curated tables.

Landed JSON is always read against these schemas, never inferred. Clock
values (a TIME type in the landed file schemas) are carried as text.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Columns that describe where a landed line came from.
FILE_COLUMNS = ["source_file", "file_modified", "line_no"]

TRACKING_LINE_DDL = (
    "timestamp string, image_corners_projection array<double>, period bigint, frame bigint, "
    "possession struct<trackable_object:bigint, group:string>, "
    "data array<struct<z:double, y:double, x:double, is_visible:boolean, "
    "trackable_object:bigint, track_id:bigint>>"
)

_SEASON = "struct<end_year:bigint, start_year:bigint, name:string, id:bigint>"
_KIT = (
    "struct<number_color:string, id:bigint, jersey_color:string, team_id:bigint, "
    f"name:string, season:{_SEASON}>"
)
_TEAM = "struct<acronym:string, short_name:string, name:string, id:bigint>"
_COACH = "struct<first_name:string, last_name:string, id:bigint>"

METADATA_LINE_DDL = (
    "pitch_width bigint, status string, "
    "players array<struct<gender:string, birthday:date, short_name:string, first_name:string, "
    "id:bigint, own_goal:bigint, team_player_id:bigint, injured:boolean, red_card:bigint, "
    "end_time:string, yellow_card:bigint, number:bigint, trackable_object:bigint, "
    "team_id:bigint, start_time:string, goal:bigint, last_name:string, "
    "player_role:struct<acronym:string, name:string, id:bigint>>>, "
    "referees array<string>, "
    "competition_round struct<potential_overtime:boolean, round_number:bigint, name:string, id:bigint>, "
    "stadium struct<capacity:bigint, city:string, name:string, id:bigint>, "
    f"away_team_coach {_COACH}, "
    f"competition_edition struct<name:string, season:{_SEASON}, "
    "competition:struct<name:string, area:string, id:bigint>, id:bigint>, "
    f"away_team_kit {_KIT}, home_team_kit {_KIT}, pitch_length bigint, away_team {_TEAM}, "
    f"home_team_side array<string>, home_team {_TEAM}, away_team_score bigint, id bigint, "
    f"home_team_coach {_COACH}, date_time timestamp_ntz, ball struct<trackable_object:bigint>, "
    "home_team_score bigint"
)

EVENT_DDL = (
    "event_id bigint, revision bigint, game_id bigint, period bigint, clock string, "
    "team_id bigint, player_id bigint, event_type string, outcome string, x double, y double, "
    "received_at timestamp_ntz"
)

STEP_LOG_DDL = (
    "tec_id string, tec_date timestamp_ntz, step_name string, step_id bigint, status string, "
    "execution_time string, filename_source string"
)

_FILE_DDL = "source_file string, file_modified timestamp_ntz, line_no bigint, "

LANDED_TRACKING_DDL = _FILE_DDL + TRACKING_LINE_DDL
LANDED_METADATA_DDL = _FILE_DDL + METADATA_LINE_DDL

GAME_SUMMARY_DDL = (
    "game_id bigint, date_time timestamp_ntz, status string, home_team_name string, "
    "home_team_id bigint, home_team_score bigint, away_team_score bigint, away_team_id bigint, "
    "away_team_name string, competition_round_id bigint, competition_round_number bigint, "
    "competition_round_name string, potential_overtime boolean, competition_name string, "
    "competition_id bigint, season_name string, season_id bigint, stadium_id bigint, "
    "stadium_name string, pitch_width bigint, pitch_length bigint, ball_id bigint, "
    "home_team_side_1st_half string, home_team_side_2nd_half string, home_result string, "
    "away_result string, tec_id string, created_at timestamp_ntz"
)

GAME_PLAYERS_SUMMARY_DDL = (
    "game_id bigint, date_time timestamp_ntz, status string, round_number bigint, "
    "season_name string, season_id bigint, competition_name string, competition_id bigint, "
    "competition_area string, short_name string, gender string, birthday date, "
    "first_name string, last_name string, player_id bigint, trackable_object bigint, "
    "role_acronym string, role_name string, role_id bigint, number bigint, team_id bigint, "
    "start_time string, end_time string, goal bigint, red_card bigint, injured boolean, "
    "own_goal bigint, team_player_id bigint, tec_id string, tec_created_at timestamp_ntz"
)

GAME_TRACKING_DDL = (
    "game_id bigint, period bigint, timestamp string, game_hour bigint, game_minutes bigint, "
    "game_seconds bigint, game_microseconds bigint, frame bigint, "
    "possession_trackable_object bigint, possession_group string, z double, y double, x double, "
    "is_visible boolean, trackable_object bigint, track_id bigint, tec_id string, "
    "created_at timestamp_ntz"
)

STEP_EXECUTION_DDL = (
    "tec_id string, tec_date timestamp_ntz, step_name string, step_id bigint, status string, "
    "execution_time double, filename_source string"
)


def struct_type(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_type(ddl).fields]
