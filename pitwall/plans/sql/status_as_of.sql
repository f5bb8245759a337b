with snap as (
    select distinct statusid, status, synced_at::timestamp as synced_at from f1_status_syncs
), flagged as (
    select *, lag(synced_at) over w is null
              or lag(status) over w is distinct from status as starts
    from snap window w as (partition by statusid order by synced_at)
), versions as (
    select statusid, status, synced_at as valid_from,
           lead(synced_at) over (partition by statusid order by synced_at) as valid_to
    from flagged where starts
)
select statusid, status from versions
where valid_from <= timestamp '2026-02-01 00:00:00'
  and (valid_to is null or timestamp '2026-02-01 00:00:00' < valid_to)
