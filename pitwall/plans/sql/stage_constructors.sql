select constructorid, constructorref, name as constructor_name,
       nationality as constructor_nationality, url
from f1_constructors
