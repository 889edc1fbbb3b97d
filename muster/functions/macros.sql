-- The column functions of this package, for DuckDB.

CREATE MACRO trimmed(arg) AS regexp_replace(arg, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g');

CREATE MACRO tidy(arg) AS nullif(trimmed(arg), '');

CREATE MACRO squeeze(arg) AS trimmed(regexp_replace(arg, '[\t-\r\x{85}\pZ]+', ' ', 'g'));

CREATE MACRO reveal(arg) AS regexp_replace(arg, '[\x{A0}\x{202F}\x{200B}\x{FEFF}]', ' ', 'g');

CREATE MACRO norm_email(arg) AS lower(tidy(arg));

CREATE MACRO norm_phone(arg) AS nullif(right(regexp_replace(arg, '[^0-9]', '', 'g'), 10), '');

CREATE MACRO safe_name(arg) AS
    coalesce(nullif(regexp_replace(trim(regexp_replace(lower(arg), '[^a-z0-9]+', '_', 'g'), '_'),
                                   '^([0-9])', '_\1'), ''), '_unnamed');

CREATE MACRO read_integer(arg) AS try_cast(regexp_extract(trimmed(arg), '^[+-]?[0-9]+$') AS BIGINT);

CREATE MACRO read_rounded(arg) AS
    try_cast(round(try_cast(regexp_extract(trimmed(arg), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                            AS DECIMAL(38, 15))) AS BIGINT);

CREATE MACRO read_boolean(arg) AS CASE lower(arg) WHEN 'true' THEN true WHEN 'false' THEN false END;

CREATE MACRO read_date(arg) AS try_cast(regexp_extract(trimmed(arg), '^\d{4}-\d\d-\d\d$') AS DATE);

CREATE MACRO read_time(arg) AS nullif(regexp_extract(trimmed(arg), '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'), '');

CREATE MACRO timestamp_text(arg) AS
    regexp_extract(trimmed(arg),
                   '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?$');

CREATE MACRO read_timestamp(arg) AS
    try_cast(regexp_replace(regexp_replace(timestamp_text(arg), '^.{10}$', '\0 00:00:00'), '^.{19}[.0-9]*$', '\0Z')
             AS TIMESTAMPTZ);

CREATE MACRO read_wall_clock(arg) AS try_cast(regexp_extract(timestamp_text(arg), '^.{10}(.{9}[.0-9]*)?') AS TIMESTAMP);

CREATE MACRO utc_date(arg) AS CAST(timezone('UTC', arg) AS DATE);

CREATE MACRO utc_hour(arg) AS timezone('UTC', date_trunc('hour', timezone('UTC', arg)));

CREATE MACRO office_label(arg) AS strftime(timezone('America/New_York', arg), '%Y-%m-%d %I:%M %p');

CREATE MACRO valid_json(arg) AS CASE WHEN json_valid(arg) THEN arg ELSE 'null' END;

-- Decodes only the entities that the portal writes.
CREATE MACRO html_text(arg) AS
    squeeze(replace(replace(replace(replace(replace(regexp_replace(arg, '<[^>]*>', '', 'g'),
        '&#x27;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'));
