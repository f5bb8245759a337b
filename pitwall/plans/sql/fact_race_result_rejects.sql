with race_state as (
    select raceid,
           bool_or(regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   and try_cast(trim(date) as date) is not null) as has_valid_date
    from f1_races group by raceid
), labelled as (
    select r.resultid, r.raceid, r.statusid,
           case when rs.raceid is null then 'unknown_race'
                when not coalesce(rs.has_valid_date, false) then 'bad_race_date'
                when not exists (select 1 from f1_status s where s.statusid = r.statusid)
                     then 'unknown_status' end as reason
    from f1_results r left join race_state rs on r.raceid = rs.raceid
)
select * from labelled where reason is not null
