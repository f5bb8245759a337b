select md5(coalesce(cast(constructorid as varchar), '_dbt_utils_surrogate_key_null_')) as constructor_key,
       name as constructor_name, nationality as constructor_nationality
from f1_constructors
