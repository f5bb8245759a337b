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
)
select queue, messageId, notification_id, position,
       json_extract_string(e, '$.datetime') as datetime, json_extract_string(e, '$.track') as track,
       measure_name, try_cast(json_extract_string(e, '$.' || measure_name) as double) as measure
from named
