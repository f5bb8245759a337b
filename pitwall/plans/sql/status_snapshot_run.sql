with snap as (
    select distinct statusid, status, synced_at::timestamp as clock from f1_status_syncs
    where synced_at::timestamp <= timestamp '2026-02-01 00:00:00'
    union all
    select distinct statusid, status, timestamp '2026-04-01 00:00:00' from f1_status
), flagged as (
    select *, lag(clock) over w is null or lag(status) over w is distinct from status as starts
    from snap window w as (partition by statusid order by clock)
)
select statusid, status, clock as valid_from,
       lead(clock) over (partition by statusid order by clock) as valid_to
from flagged where starts
