select distinct on (statusid) statusid, status, synced_at::timestamp as synced_at
from f1_status_syncs
order by statusid, synced_at desc
