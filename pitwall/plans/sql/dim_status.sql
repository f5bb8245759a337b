select md5(coalesce(cast(statusid as varchar), '_dbt_utils_surrogate_key_null_')) as status_key,
       statusid, status, timestamp '1900-01-01 00:00:00' as valid_from,
       timestamp '9999-12-31 00:00:00' as valid_to
from f1_status
