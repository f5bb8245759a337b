with messages as (
    select distinct on (topic, partition, "offset") topic, partition, "offset", value
    from sensor_records
)
select s.sink, m.topic, m.partition, m."offset", m.value
from (values ('archive'), ('notify')) s(sink), messages m
