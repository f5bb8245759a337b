with checks as (
    select 'f1_circuits' as model, 'circuitid' as column_name,
           (select count(*) from (select circuitid from f1_circuits where circuitid is not null
                                  group by 1 having count(*) > 1)) as failures
    union all
    select 'f1_constructors', 'constructorid',
           (select count(*) from (select constructorid from f1_constructors where constructorid is not null
                                  group by 1 having count(*) > 1))
    union all
    select 'f1_drivers', 'driverid',
           (select count(*) from (select driverid from f1_drivers where driverid is not null
                                  group by 1 having count(*) > 1))
    union all
    select 'f1_results', 'resultid',
           (select count(*) from (select resultid from f1_results where resultid is not null
                                  group by 1 having count(*) > 1))
    union all
    select 'f1_status', 'statusid',
           (select count(*) from (select statusid from f1_status where statusid is not null
                                  group by 1 having count(*) > 1))
)
select model, column_name, failures, case when failures = 0 then 'pass' else 'fail' end as status
from checks
