with firsts as (
    select queue, messageId, arg_min(body, (receive_count, sent_at)) as body
    from queue_messages group by queue, messageId
), envelopes as (
    select queue, messageId, json_extract_string(body, '$.MessageId') as notification_id,
           json_extract_string(body, '$.Message') as msg
    from (select queue, messageId,
                 case when (case when json_valid(body) then json_type(body::json) = 'OBJECT' else false end)
                      then body end as body
          from firsts)
    where body is not null
), arrays as (
    select queue, messageId, notification_id,
           case when (case when json_valid(msg) then json_type(msg::json) = 'ARRAY' else false end) then msg end as msg
    from envelopes
), elements as (
    select queue, messageId, notification_id, cast(i as integer) as position,
           json_extract(msg, '$[' || i || ']') as e
    from arrays, range(cast(coalesce(json_array_length(msg), 0) as bigint)) t(i)
), named as (
    select *, case when json_exists(e, '$.air_temperature') then 'air_temperature'
                   when json_exists(e, '$.track_temperature') then 'track_temperature'
                   when json_exists(e, '$.humidity') then 'humidity'
                   when json_exists(e, '$.air_pressure') then 'air_pressure' end as measure_name
    from elements
), archive as (
    select distinct case measure_name when 'air_temperature' then 'air_temp'
                         when 'track_temperature' then 'track_temp' else measure_name end as topic,
           json_extract_string(e, '$.datetime') as datetime, json_extract_string(e, '$.track') as track
    from named
    where queue = 'archive' and measure_name is not null and json_extract_string(e, '$.datetime') is not null
), log as (
    select distinct topic, json_extract_string(v, '$.datetime') as datetime, json_extract_string(v, '$.track') as track
    from (select topic, case when (case when json_valid(decode(value)) then json_type(decode(value)::json) = 'OBJECT' else false end) then decode(value) end as v from sensor_records
          where topic in ('air_temp', 'track_temp', 'humidity', 'air_pressure'))
    where (case when json_valid(v) then json_type(v::json) = 'OBJECT' else false end) and json_extract_string(v, '$.datetime') is not null
), both_sides as (
    select coalesce(l.topic, a.topic) as topic, coalesce(l.datetime, a.datetime) as datetime,
           l.topic is not null as in_log, a.topic is not null as in_archive
    from log l full outer join archive a
      on l.topic = a.topic and l.datetime = a.datetime and l.track is not distinct from a.track
)
select topic, date_trunc('minute', try_cast(datetime as timestamp)) as datetime_minute,
       count(*) filter (where not in_log) as archive_only,
       count(*) filter (where not in_archive) as log_only
from both_sides group by 1, 2
having count(*) filter (where not in_log) > 0 or count(*) filter (where not in_archive) > 0
