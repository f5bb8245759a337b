with sources(source, topic) as (
    values ('iot_air_temp', 'air_temp'), ('iot_track_temp', 'track_temp'),
           ('iot_humidity', 'humidity'), ('iot_air_pressure', 'air_pressure')
), newest as (
    select topic, max(timestamp)::timestamp as max_loaded_at from sensor_records group by topic
)
select s.source, n.max_loaded_at,
       cast(floor(epoch_us(timestamp '2026-03-29 02:00:00' - n.max_loaded_at) / 1000000) as bigint) as age_seconds,
       case when floor(epoch_us(timestamp '2026-03-29 02:00:00' - n.max_loaded_at) / 1000000) <= 3600
            then 'pass' else 'warn' end as status
from sources s left join newest n on s.topic = n.topic
