with aged as (
    select topic, partition, "offset",
           floor(epoch_us(timestamp '2026-04-10 00:00:00' - timestamp::timestamp) / 86400000000) as age
    from sensor_records
)
select topic, partition, "offset", case when age < 30 then 'hot' else 'cold' end as tier
from aged where age < 365
