"""Column layout of the visitor log and the constants its files are read by."""

from __future__ import annotations

# The 27 fields of a monthly visitor-record file, in file order, as snake_case names.
VISIT_FIELDS: tuple[str, ...] = (
    "last_name",
    "first_name",
    "middle_initial",
    "uin",
    "badge_number",
    "access_type",
    "toa",
    "poa",
    "tod",
    "pod",
    "appt_made",
    "appt_start",
    "appt_end",
    "appt_cancel",
    "total_people",
    "last_updated_by",
    "post",
    "last_entry",
    "terminal_suffix",
    "visitee_last_name",
    "visitee_first_name",
    "meeting_location",
    "meeting_room",
    "caller_last_name",
    "caller_first_name",
    "caller_room",
    "release_date",
)

# The loaded log carries the file each record came from after the 27 fields.
SOURCE_FILE = "source_file"
VISIT_LOG_COLUMNS: tuple[str, ...] = VISIT_FIELDS + (SOURCE_FILE,)

# Header line of a file, in the two spellings the releases use: the last two
# fields are either upper case with underscores or title case with spaces.
HEADER_UPPER = (
    "Last Name,First Name,Middle Initial,UIN,BDGNBR,Access Type,TOA,POA,TOD,POD,"
    "Appointment Made Date,Appointment Start Date,Appointment End Date,"
    "Appointment Cancel Date,Total People,Last Updated By,POST,Last Entry Date,"
    "Terminal Suffix,Visitee Last Name,Visitee First Name,Meeting Location,"
    "Meeting Room,Caller Last Name,Caller First Name,CALLER_ROOM,RELEASEDATE"
)
HEADER_TITLE = (
    "Last Name,First Name,Middle Initial,UIN,BDGNBR,Access Type,TOA,POA,TOD,POD,"
    "Appointment Made Date,Appointment Start Date,Appointment End Date,"
    "Appointment Cancel Date,Total People,Last Updated By,POST,Last Entry Date,"
    "Terminal Suffix,Visitee Last Name,Visitee First Name,Meeting Location,"
    "Meeting Room,Caller Last Name,Caller First Name,Caller Room,Release Date"
)
HEADER_SPELLINGS = {"upper": HEADER_UPPER, "title": HEADER_TITLE}

# Columns written as M/d/yyyy H:mm, and the arrival column written on a 12-hour clock.
APPOINTMENT_TIME_COLUMNS: tuple[str, ...] = (
    "appt_made",
    "appt_start",
    "appt_end",
    "appt_cancel",
    "last_entry",
)
ARRIVAL_TIME_COLUMN = "toa"
PARTY_SIZE_COLUMN = "total_people"
TYPED_COLUMNS: tuple[str, ...] = APPOINTMENT_TIME_COLUMNS + (ARRIVAL_TIME_COLUMN, PARTY_SIZE_COLUMN)

# Grouping keys of the rankings.
VISITOR_KEYS = ("first_name", "last_name", "middle_initial")
VISITEE_KEYS = ("visitee_first_name", "visitee_last_name")
PAIR_KEYS = ("first_name", "middle_initial", "last_name", "visitee_first_name", "visitee_last_name")
VISITOR_KEYS_FML = ("first_name", "middle_initial", "last_name")

# Placeholder words that pandas' CSV reader treats as missing by default; the
# alternative reading of the files turns them into NULL.
PANDAS_NULL_TOKENS: tuple[str, ...] = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
