select 'f1_constructors' as model, 'constructorref' as column_name, constructorid as id, constructorref as value
from f1_constructors where length(constructorref) <= 0
union all
select 'f1_drivers', 'forename', driverid, forename from f1_drivers where length(forename) <= 0
union all
select 'f1_drivers', 'surname', driverid, surname from f1_drivers where length(surname) <= 0
