"""Plain-Python alignment of decoded readings, bucket by bucket, used to check the Spark job."""

IDX = dict(p=0, o=1, pos=2, arr=3, ten=4, tmpl=5, dev=6, msg=7, gw=8, eq=9, dir=10, prop=11, time=12)

def bucket(t, D): return t - (t % D)

def align(readings, D, L, by_tenant=False, until=None, max_fill=None, rest_of_message=False, arrival_max=None):
    rs = [r for r in readings if arrival_max is None or r[3] <= arrival_max]
    late = lambda r: bucket(r[12], D) < bucket(r[3], D) - L
    if rest_of_message:
        first_late = {}
        for r in rs:
            if late(r):
                k = (r[0], r[1]); first_late[k] = min(first_late.get(k, 10**9), r[2])
        rs = [r for r in rs if r[2] < first_late.get((r[0], r[1]), 10**9)]
    else:
        rs = [r for r in rs if not late(r)]
    groups = {}
    for r in rs:
        key = (r[4], r[6]) if by_tenant else (r[6],)
        b = bucket(r[12], D)
        g = groups.setdefault(key, {}).setdefault(b, {'first': None, 'props': {}, 'st': None})
        ordv = (r[3], r[0], r[1], r[2])
        if g['first'] is None or ordv < g['first'][0]: g['first'] = (ordv, r)
        cur = g['props'].get(r[11])
        if cur is None or ordv > cur[0]: g['props'][r[11]] = (ordv, r[13:18])
        g['st'] = r[3] if g['st'] is None else max(g['st'], r[3])
    end = None if until is None else (until // D) * D - D - L
    out = []
    for key, bks in groups.items():
        bs = sorted(b for b in bks if end is None or b <= end)
        if not bs: continue
        last_b = bs[-1] if end is None else end
        cur = None; cur_b = None
        bset = set(bs)
        t = bs[0]
        while t <= last_b:
            if t in bset:
                cur, cur_b, filled = bks[t], t, False
            else:
                filled = True
                if max_fill is not None and t - cur_b > max_fill * D:
                    t += D; continue
            fr = cur['first'][1]
            for prop, (_, val) in cur['props'].items():
                out.append((fr[6] if not by_tenant else key[1], t, prop, *val, 'io_' + fr[5] + '_property',
                            fr[4], fr[8], fr[9], fr[10], cur['st'], filled))
            t += D
    return out
